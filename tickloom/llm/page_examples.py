"""Synthetic training pages for the main-text model: articles embedded in random layouts, so the labels are known.

Layouts vary in how informative their markup is, from semantic tags to descriptive class names to bare `div`s.
"""

from collections.abc import Sequence
from html import escape
from random import Random

# A private-use character that marks each run of an article's text.
MARKER = chr(0xE000)

# Maps each page section to its semantic tag and commonly used class names.
_PAGE_SECTIONS = {
    "header": ("header", "site-header masthead header top-bar"),
    "menu": ("nav", "menu navbar main-nav breadcrumbs"),
    "notice": ("div", "cookie-notice consent alert newsletter"),
    "advert": ("div", "ad advert sponsored promo-box"),
    "sidebar": ("aside", "sidebar widget related-posts side"),
    "share": ("div", "share social-links post-tags"),
    "comments": ("section", "comments comment-list discussion"),
    "comment": ("article", "comment reply comment-text"),
    "footer": ("footer", "footer site-footer copyright"),
    "main": ("main", "main content main-content"),
    "article": ("article", "post article story entry"),
    "title": ("header", "entry-header post-head"),
    "body": ("div", "entry-content article-body text"),
}
_WRAPPERS = ("row", "wrap", "page", "content", "has-sidebar")


def generate_synthetic_pages(
    articles: Sequence[Sequence[str]], count: int, seed: int = 0
) -> list[str]:
    """Generate `count` HTML pages, each with one article as main content and boilerplate sampled from `articles`."""
    rng = Random(seed)
    articles = [article for article in articles if article] or [
        ["Some plain words, to fill a page with. " * 6] * 5
    ]
    return [_Layout(rng, articles).page() for _ in range(count)]


class _Layout:
    def __init__(self, rng: Random, articles: Sequence[Sequence[str]]):
        self._random, self._articles = rng, articles
        self._semantic, self._named = rng.choice(
            [(1, 0), (1, 1), (0.5, 1), (0, 1), (0, 1), (0.3, 0.6), (0, 0)]
        )

    def page(self) -> str:
        comments = self._maybe(0.5, self._comments())
        nested_comments, comments = (
            (comments, "") if self._chance(0.3) else ("", comments)
        )
        column = (
            self._article(nested_comments) + comments + self._maybe(0.2, self._form())
        )
        columns = [
            self._part("main", column) if self._chance(0.5) else column,
            self._maybe(0.6, self._sidebar()),
        ]
        content = "".join(self._random.sample(columns, 2))
        for _ in range(self._random.randrange(3)):
            content = f'<div class="{self._random.choice(_WRAPPERS)}">{content}</div>'
        site_name = self._link() if self._chance(0.5) else self._words(4)
        brand = self._tagged(
            self._random.choice(["h1", "div", "p"]), site_name
        ) + self._maybe(0.5, self._links("menu"))
        header_parts = [
            self._maybe(0.7, self._part("header", brand)),
            self._links("menu"),
        ]
        footer = self._part(
            "footer",
            self._loose(self._words(25)) + self._maybe(0.5, self._links("menu")),
        )
        parts = [
            *header_parts,
            self._maybe(0.5, self._advert()),
            content,
            self._maybe(0.2, self._advert()),
            footer,
        ]
        parts.insert(
            self._random.choice([0, 2, len(parts)]), self._maybe(0.5, self._notice())
        )
        body = "".join(part for part in parts if part is content or self._chance(0.85))
        return self._tagged(
            "form" if self._chance(0.04) else "body",
            body if self._chance(0.95) else self._article(""),
        )

    def _article(self, trailing_html: str) -> str:
        paragraphs = self._random.choice(self._articles)[
            : self._random.choice([1, 2, 4, 6, 8, 12])
        ]
        blocks = [
            self._block(paragraph) + self._maybe(0.12, self._insert())
            for paragraph in paragraphs
        ]
        body = (
            self._part("body", "".join(blocks))
            if self._chance(0.4)
            else "".join(blocks)
        )
        title = self._tagged(
            "h1" if self._chance(0.85) else "h2", MARKER + self._words(10)
        )
        title = self._maybe(
            0.85, self._part("title", title) if self._chance(0.2) else title
        )
        content = title + body + self._maybe(0.25, self._links("share")) + trailing_html
        return (
            self._part("article", content)
            if self._chance(0.85)
            else self._loose(content, "div")
        )

    def _block(self, paragraph: str) -> str:
        text = MARKER + escape(paragraph)
        random_value = self._random.random()
        if random_value < 0.2:
            inline = self._tagged(
                self._random.choice(["a", "a", "b", "em"]), MARKER + self._words(4)
            )
            return self._tagged("p", f"{text} {inline} {MARKER}{self._words(12)}")
        if random_value < 0.3:
            return self._loose(
                self._tagged("h2", MARKER + self._words(6)) + self._tagged("p", text),
                "section",
            )
        if random_value < 0.4:
            container_tag, item_tag = self._random.choice(
                [("ul", "li"), ("ol", "li"), ("table", "td")]
            )
            items = [
                self._tagged(item_tag, MARKER + self._words(12))
                for _ in range(self._random.randint(2, 4))
            ]
            return self._tagged("p", text) + self._tagged(container_tag, "".join(items))
        return self._tagged(
            self._random.choice(["p"] * 6 + ["div", "blockquote"]), text
        )

    def _insert(self) -> str:
        """Generate a boilerplate element to insert between an article's blocks."""
        aside = self._part(
            self._random.choice(["sidebar", "sidebar", "footer"]),
            self._loose(self._words(40)),
        )
        return self._random.choice(
            [aside, aside, self._advert(), self._advert(), self._notice(), self._form()]
        )

    def _sidebar(self) -> str:
        about = self._maybe(0.6, self._tagged("p", self._words(50)))
        return self._part(
            "sidebar",
            self._tagged("h3", self._words(3))
            + about
            + self._maybe(0.8, self._links("menu")),
        )

    def _comments(self) -> str:
        posts = [
            self._part(
                "comment",
                self._loose(self._link(), "div") + self._loose(self._words(80)),
            )
            for _ in range(self._random.randint(1, 4))
        ]
        return self._part(
            "comments",
            self._maybe(0.6, self._tagged("h3", self._words(2))) + "".join(posts),
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._loose(self._words(30) + self._maybe(0.5, self._link()))
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._link() if self._chance(0.4) else self._loose(self._words(20)),
        )

    def _form(self) -> str:
        return self._tagged("form", self._loose(self._words(15)) + "<input>")

    def _links(self, section: str) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 5))]
        list_html = self._tagged(
            "ul", "".join(self._tagged("li", link) for link in links)
        )
        return self._part(
            section, list_html if self._chance(0.6) else " | ".join(links)
        )

    def _link(self) -> str:
        return self._tagged("a", self._words(self._random.choice([1, 2, 8])))

    def _part(self, section: str, content: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        is_named = (
            self._chance(self._named)
            or tag in ("div", "section")
            and self._chance(self._semantic)
        )
        generic_tags = (
            ["div"] * 5
            + ["section", "td"]
            + ([] if "</" in content else ["div", "p", "p", "span", "li"])
        )
        tag = (
            tag
            if tag != "div" and self._chance(self._semantic)
            else self._random.choice(generic_tags)
        )
        return f'<{tag} class="{self._random.choice(class_names.split()) if is_named else "box"}">{content}</{tag}>'

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._random.choice(self._articles)).split()
        return escape(
            " ".join(words[: self._random.randint(1 + max_words // 4, max_words)])
        )

    def _loose(self, content: str, tag: str = "p") -> str:
        return self._tagged(tag, content) if self._chance(0.5) else content

    def _maybe(self, probability: float, content: str) -> str:
        return content if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _tagged(tag: str, content: str) -> str:
        return f"<{tag}>{content}</{tag}>"
