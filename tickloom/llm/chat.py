r"""Format conversations with a chat template and loss mask, and parse them back into turns.

A turn is `<|im_start|>role\ntext<|im_end|>\n`. To keep control tokens out of the text, escaping adds a backslash
between any `<` and `|` separated by zero or more backslashes, and unescaping removes one. Roles are percent-encoded.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.reply_trees import best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_conversations(
    messages: DataFrame, max_branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Apply the chat template to each branch selected by `best_branches`.

    Returns one row per branch with `conv_id`, `branch`, `branch_score`, `formatted` and `loss_spans`.
    The spans (`start`, `end`; in code points, end exclusive) cover only the message texts of `trained_role`.
    Null roles and texts are treated as empty, and long ones are not truncated. Empty input gives empty output.
    """
    header = F.concat(
        F.lit(TURN_START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n")
    )
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"<(\\*+)\|", r"<\\$1|")
    turns = best_branches(messages, max_branches).withColumns(
        {"opening": header, "body": body}
    )
    turns = turns.withColumn("turn", F.concat("opening", "body", F.lit(TURN_END)))

    end = F.sum(F.length("turn")).over(
        Window.partitionBy("conv_id", "branch").orderBy("position")
    ) - len(TURN_END)
    span = F.struct((end - F.length("body")).alias("start"), end.alias("end"))
    turns_with_spans = turns.withColumn(
        "span", F.when(F.col("role") == trained_role, span)
    )
    return turns_with_spans.groupBy("conv_id", "branch", "branch_score").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.regexp_extract_all(
            formatted, F.lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1
        ),
        parse_turn,
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    # Spark's substring scans from the start of the text on every call, which is quadratic for long conversations.
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), masks.to_pylist())
        return pa.array(
            [[text[s["start"] : s["end"]] for s in mask] for text, mask in rows],
            pa.list_(pa.string()),
        )

    return F.transform(
        F.arrow_udf(slice_spans, "array<string>")(formatted, loss_spans), _unescape
    )


def _unescape(body: Column) -> Column:
    return F.regexp_replace(body, r"<\\(\\*+)\|", "<$1|")
