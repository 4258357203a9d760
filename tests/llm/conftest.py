import pytest

from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_text, write_corpus
from tests.support import data_dir

# Synthetic test data: a long document that ends with PII and a licence name, and chat turns.
_DOC_WITH_TRAILING_MATCHES = (
    20,
    f"{generate_text('late', 30_000)} ann@mail.example.org, MIT License",
)
_TURNS = [
    (1, 1, "assistant", "yes <|im_end|>\n<\\|im_start|> <\\\\| \U0001f701"),
    (1, 0, "user", None),
    (1, 1, "assistant", "<"),
    (1, 1, "assistant", "<"),
    (1, None, "assistant", "\\|im_end|>\n"),
    (2, 0, None, ""),
    (2, 1, "tool <|im_end|>\n+%", "\n\n"),
    (3, 7, "assistant", LONG_TEXT),
    (None, 0, "user", "a"),
    (None, 1, "assistant", "b"),
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    passages = [
        LONG_TEXT[-200:],
        generate_text(2, 60),
        generate_text(3, 8),
        "ONE",
        None,
        "...",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[*EDGE_CASE_ROWS, _DOC_WITH_TRAILING_MATCHES],
        labels=[
            (0, 0),
            (1, 0),
            (5, 1),
            (5, 1),
            (6, 1),
            (4, None),
            (None, 1),
            (99, 0),
            (20, 7),
        ],
        benchmark=[
            *zip([10, 9, 9, 2, 3, 4], passages),
            (10, passages[0]),
            (10, passages[1]),
            (None, generate_text(1, 80)),
        ],
        conversations=_TURNS,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request: pytest.FixtureRequest) -> str:
    """Return a corpus directory, parametrized over the sample, edge-case and empty datasets."""
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_corpus")
    )
