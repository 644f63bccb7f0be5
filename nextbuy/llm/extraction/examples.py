"""Default training data for main-text extraction: synthetic labelled pages in common article layouts.

Page sections are marked with semantic elements, with CSS classes, or not at all. Teams with their own
annotated pages should train on those instead, or on both.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from nextbuy.config import SEED
from nextbuy.llm.filler import generate_word
from nextbuy.sources.workspace import create_local_dataframe

# Maps each page section to its semantic element and the CSS class used in place of that element.
_BOILERPLATE_PARTS = {
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "site-footer"),
    "column": ("main", "content"),
    "article": ("article", "post-body"),
}


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 300, seed: int = SEED
) -> DataFrame:
    """Generate synthetic ``html`` pages labelled with their main ``text``."""
    rng = random.Random(seed)
    return create_local_dataframe(
        spark,
        [_PageGenerator(rng).page() for _ in range(n_pages)],
        "html string, text string",
    )


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._named_share = rng.choice([0, 0.5, 0.5, 1])
        self._paragraph_tag = rng.choice(["p", "p", "div"])
        self._lines: list[str] = []

    def page(self) -> tuple[str, str]:
        comments = "".join(
            f"<div><b>{self._words(1, 2)}</b><p>{self._words(5, 70)}</p></div>"
            for _ in range(4)
        )
        main_column = article = self._article()
        if self._paragraph_tag == "div" or self._chance.random() < 0.8:
            main_column = self._part(
                "column",
                self._part("article", article) + self._maybe("comments", comments),
            )
        sections = [
            self._maybe("notice", f"<p>{self._words(8, 50)}</p>"),
            self._part("menu", self._links()),
            self._maybe("advert", self._words(4, 25)),
            main_column,
            self._maybe(
                "sidebar",
                f"<h3>{self._words(1, 3)}</h3><p>{self._words(5, 50)}</p>{self._links()}",
            ),
            self._part(
                "footer",
                f'&copy; {self._words(3, 25)} <a href="/about">{self._words(1, 2)}</a>',
            ),
        ]
        return f"<html><body>{''.join(sections)}</body></html>", "\n".join(self._lines)

    def _article(self) -> str:
        # Without semantic markup, only its length distinguishes the article from boilerplate.
        n_long = self._chance.choice([0, 1, 3] if self._named_share == 1 else [2, 3, 6])
        long_flags = [True] * n_long + [False] * self._chance.randint(1, 6)
        self._chance.shuffle(long_flags)
        title = self._line("h1", 1, 9)
        blocks = [
            self._line(self._paragraph_tag, 40, 90) if is_long else self._other_block()
            for is_long in long_flags
        ]
        return title + "".join(blocks)

    def _other_block(self) -> str:
        match self._chance.randrange(7):
            case 0:
                return f"<ul>{self._line('li', 1, 6)}{self._line('li', 1, 6)}</ul>"
            case 1:
                return f"<table><tr>{self._line('td', 1, 2)}{self._line('td', 1, 2)}</tr></table>"
            case 2:
                return f"<blockquote>{self._line('p', 3, 30)}</blockquote>"
            case 3:
                return f'<div class="advert">{self._words(4, 20)}</div><div><img src="photo.png"></div>'
            case _:
                return "<br>" + self._line(
                    self._chance.choice(["h2", self._paragraph_tag]), 1, 3
                )

    def _line(self, tag: str, min_words: int, max_words: int) -> str:
        self._lines.append(text := self._words(min_words, max_words))
        templates = ["{}"] * 12 + ["<b>{}</b>", '<a href="/more">{}</a>']
        return f"<{tag}>{' '.join(self._chance.choice(templates).format(word) for word in text.split())}</{tag}>"

    def _part(self, section: str, content: str) -> str:
        tag, css_class = _BOILERPLATE_PARTS[section]
        if self._chance.random() >= self._named_share:
            return f"<div>{content}</div>"
        return self._chance.choice(
            [f"<{tag}>{content}</{tag}>", f'<div class="{css_class}">{content}</div>']
        )

    def _maybe(self, section: str, content: str) -> str:
        return self._part(section, content) if self._chance.random() < 0.6 else ""

    def _links(self) -> str:
        items = [
            f'<li><a href="/">{self._words(1, 4)}</a></li>'
            for _ in range(self._chance.randint(1, 7))
        ]
        return f"<ul>{''.join(items)}</ul>"

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self._chance.randint(min_words, max_words)
        return " ".join(
            generate_word(self._chance, common_share=0.35) for _ in range(n_words)
        )
