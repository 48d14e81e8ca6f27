"""A small synthetic training set for the block classifier, for users with no labelled pages of their own.

The pages use common layouts filled with placeholder words. This is sufficient because the decision tree uses
only page structure, not vocabulary. Page regions are marked by semantic elements, by clear or ambiguous class
names, or not at all, and some pages are flat, with no wrapper elements. Articles often have names and headings
that resemble boilerplate. As a result, no single markup hint is reliable by itself.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pregame.sources.tables import create_local_df

_STYLES = (
    "elements",
    "elements",
    "elements",
    "classes",
    "vague classes",
    "unmarked",
    "flat",
    "flat",
    "flat",
)
_MISLEADING_NAMES = (
    "side-effects",
    "social-security",
    "related-work",
    "market-share",
    "post category-social",
)


class _PageGenerator:
    """Generates one synthetic page and records its main text blocks in `main_blocks`."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._numbers = count()
        self._style = self._random.choice(_STYLES)
        self._paragraph = (
            "div" if self._chance(0.5 if self._style == "flat" else 0.2) else "p"
        )
        self.main_blocks: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        return f"w{next(self._numbers)}" + " w" * (
            self._random.randint(min_words, max_words) - 1
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _several(
        self, min_count: int, max_count: int, generate: Callable[[], str]
    ) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._chance(probability) else ""

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        if self._style == "flat":
            return inner_html
        class_name = {"vague classes": f"acme-{class_name}", "unmarked": "box"}.get(
            self._style, class_name
        )
        tag = tag if self._style == "elements" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _line(self, inner_html: str) -> str:
        tag = (
            "div"
            if self._chance({"flat": 1, "unmarked": 0.7}.get(self._style, 0.5))
            else "p"
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def _link_list(self, min_words: int, max_words: int) -> str:
        if self._chance(0.5 if self._style == "flat" else 0.2):
            return self._several(
                2, 7, lambda: f"<div>{self._link(min_words, max_words)}</div>"
            )
        return (
            "<ul>"
            + self._several(
                3, 7, lambda: f"<li>{self._link(min_words, max_words)}</li>"
            )
            + "</ul>"
        )

    def _main(
        self, tag: str, min_words: int, max_words: int, linked: float = 0.0
    ) -> str:
        words = self._words(min_words, max_words).split()
        self.main_blocks.append(" ".join(words))
        if not linked and len(words) > 4 and self._chance(0.3):
            linked = self._random.randint(1, min(8, len(words) // 2)) / len(words)
        if n_linked := round(linked * len(words)):
            words[-n_linked:] = [f'<a href="/">{" ".join(words[-n_linked:])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _prose(self) -> str:
        return self._main(self._paragraph, 15, self._random.choice((40, 120, 300)))

    def _advert(self) -> str:
        return self._part(
            "div",
            "ad",
            self._line(self._random.choice((self._link(3, 12), self._words(4, 14)))),
        )

    def _blocks(self) -> str:
        block_types = (
            (10, self._prose),
            (4, lambda: self._main(self._paragraph, 1, 14)),
            (
                1,
                lambda: self._main("h2", 1, 8)
                + self._main(self._paragraph, 1, self._random.choice((8, 60))),
            ),
            (1, lambda: self._main(self._random.choice(("blockquote", "pre")), 3, 40)),
            (
                0.5,
                lambda: self._main("div", 3 if self._style == "elements" else 60, 150),
            ),
            (
                1,
                lambda: "<ul>"
                + self._several(2, 5, lambda: self._main("li", 1, 15))
                + "</ul>",
            ),
            (
                1,
                lambda: self._main("p", 5, 20, linked=self._random.uniform(0.6, 1))
                + self._prose(),
            ),
            (
                0.7,
                lambda: f'<div class="ad">{self._line(self._words(4, self._random.choice((20, 200))))}</div>',
            ),
        )
        weights, generators = zip(*block_types)
        return self._several(
            1, 6, lambda: self._random.choices(generators, weights)[0]()
        )

    def _section(self) -> str:
        id_attribute = self._maybe(
            0.6, f' id="{self._random.choice(_MISLEADING_NAMES)}"'
        )
        tag = self._random.choice(("section", "section", "div"))
        return f"<{tag}{id_attribute}>{self._main('h2', 1, 6) if self._chance(0.8) else ''}{self._blocks()}</{tag}>"

    def _section_about_comments(self) -> str:
        self.main_blocks.append("Comments")
        return (
            f"<h2>Comments</h2>{self._blocks()}{self._main('h2', 1, 4)}{self._blocks()}"
        )

    def _comments(self) -> str:
        def generate_comment() -> str:
            author = self._random.choice((self._link(1, 2), self._words(1, 4)))
            comment_text = self._words(3, self._random.choice((20, 40, 150)))
            return self._part(
                "div", "comment", f"<div>{author}</div>{self._line(comment_text)}"
            )

        heading = self._random.choice(("3 Comments", "Leave a reply"))
        if self._style != "flat":
            heading = self._random.choice((heading, "COMMENTS", self._words(1, 3), ""))
        return self._part(
            "section",
            "comments",
            f"<h3>{heading}</h3>{self._several(1, 5, generate_comment)}",
        )

    def _article(self) -> str:
        title_tag = self._random.choices(
            ("h1", "h2", None), (7, 1.5, 5 if self._paragraph == "div" else 1.5)
        )[0]
        title = (
            self._main(title_tag, 1, 12, linked=self._chance(0.2)) if title_tag else ""
        )
        layouts = (
            (4, self._blocks),
            (1, lambda: self._main("p", 1, 14)),
            (1, lambda: f"<div>{self._blocks()}</div>"),
            (1, lambda: self._several(2, 3, self._section)),
            (3, lambda: self._blocks() + self._several(1, 2, self._section)),
            (1, lambda: self._blocks() + self._section_about_comments()),
        )
        weights, generators = zip(*layouts)
        body = title + self._random.choices(generators, weights)[0]()
        if self._chance(0.15):
            return f'<div class="{self._random.choice(_MISLEADING_NAMES)}">{body}</div>'
        share_links = self._part(
            "div",
            "share",
            "<div>" + self._several(2, 4, lambda: self._link(1, 2) + " ") + "</div>",
        )
        related_links = self._part(
            "aside", "related", f"<h3>{self._words(1, 3)}</h3>{self._link_list(4, 10)}"
        )
        extras = (
            (0.3, share_links),
            (0.2, related_links),
            (0.1, self._link_list(1, 6)),
            (0.15, self._comments()),
        )
        return self._part(
            "article", "post", body + "".join(self._maybe(*extra) for extra in extras)
        )

    def page(self) -> str:
        """Generate the page's HTML."""
        consent = self._words(4, self._random.choice((15, 30, 60))) + self._maybe(
            0.5, f" {self._link(1, 3)}"
        )
        notice = self._part("div", "cookie-notice", self._line(consent))
        header = self._part(
            "header",
            "header",
            f"<div>{self._link(1, 3)}</div>{self._line(self._words(3, 10))}",
        )
        menu = self._part("nav", "menu", self._link_list(1, 2))
        sidebar_text = (
            ""
            if self._style == "flat"
            else self._several(0, 2, lambda: f"<p>{self._words(10, 250)}</p>")
        )
        sidebar_links = f"<h3>{self._words(1, 3)}</h3>{self._link_list(2, 9)}"
        sidebar = self._part(
            "aside", "sidebar", sidebar_text + self._maybe(0.8, sidebar_links)
        )
        form = self._part(
            "form",
            "newsletter",
            f"{self._line(self._words(5, 20))}<input><button>Send</button>",
        )
        footer_content = self._maybe(0.4, self._link_list(1, 3)) + self._line(
            self._words(2, 20)
        )
        footer = self._part("footer", "footer", footer_content)
        probability = self._random.choice((0.05, 0.3, 0.6, 0.9))
        notice_comes_first = self._chance(0.5)
        before_main = "".join(
            self._maybe(probability, part) for part in (header, menu, self._advert())
        )
        main_html = self._part(
            "main",
            "content",
            self._article() + self._maybe(probability / 2, self._comments()),
        )
        after_main = "".join(
            self._maybe(probability, part) for part in (sidebar, self._advert(), form)
        )
        body = before_main + main_html + after_main + self._maybe(0.6, footer)
        notice = self._maybe(0.4, notice)
        return f"<html><body>{notice + body if notice_comes_first else body + notice}</body></html>"


def generate_example_pages(
    spark: SparkSession, seeds: range = range(2_000)
) -> DataFrame:
    """Generate one labelled page `(html, text)` per seed."""
    rows = [
        (generator.page(), "\n".join(generator.main_blocks))
        for generator in map(_PageGenerator, seeds)
    ]
    return create_local_df(spark, rows, "html string, text string")
