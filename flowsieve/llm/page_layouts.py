"""Synthetic training pages for the HTML extractor, for use when no hand-labeled data is available.

Filler text is placed in random layouts that mimic how sites mark up an article and its boilerplate: with semantic
elements, descriptive class names, or neither. The main text of each page is known by construction.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm.dom import ATTRIBUTE_GROUPS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_PAGES_PER_PARTITION = 500


def generate_layout_examples(
    spark: SparkSession, num_pages: int, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` pages (html, text) labeled with their main text. Deterministic for a given seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                generate_example_page(f"{seed}-{page_id}")
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*pages, strict=True)], ["html", "text"]
            )

    num_partitions = max(1, num_pages // _PAGES_PER_PARTITION)
    return spark.range(num_pages, numPartitions=num_partitions).mapInArrow(
        generate_batches, "html string, text string"
    )


def generate_example_page(seed: str) -> tuple[str, str]:
    """Return the HTML and main text of one random page."""
    generator = _LayoutGenerator(random.Random(seed))
    return generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.main_blocks: list[str] = []
        self._draw = rng
        self._semantic_share = rng.choice([0, 0.5, 1, 1])
        self._names_content = rng.random() < 0.75
        self._names_links = rng.random() < 0.7

    def page(self) -> str:
        top = self._some(0.6, "notice", "header", "menu", "advert")
        article = self._story() if self._draw.random() < 0.94 else ""
        if article.startswith("<article><h1>"):
            article = (
                self._repeat(0, 1, self._nameless)
                + article
                + self._repeat(0, 2, self._nameless)
            )
        middle = (
            self._some(0.2, "sidebar", "menu")
            + article
            + self._some(0.4, "advert", "comments", "sidebar")
        )
        for _ in range(self._draw.choice([0, 0, 1, 1, 2, 3])):
            middle = self._wrapper(middle)
        body = (
            top + middle + self._some(0.2, "form", "notice") + self._some(0.9, "footer")
        )
        if not article and self._draw.random() < 0.5:
            body = self._clutter(
                self._draw.choice(
                    ["menu", "header", "footer", "notice", "advert", "form"]
                )
            )
        elif self._draw.random() < 0.04:
            body = article
        elif self._names_content and self._draw.random() < 0.05:
            body = f"<form>{body}</form>"
        return f"<html><head><title>{self._words(2, 8)}</title></head><body>{body}</body></html>"

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._draw.random())
        return " ".join(
            f"{self._draw.getrandbits(self._draw.randint(8, 40)):x}"
            for _ in range(num_words)
        )

    def _repeat(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._draw.randint(min_count, max_count))
        )

    def _name(self, group: str) -> str:
        return self._draw.choice(ATTRIBUTE_GROUPS[group].split())

    def _wrapper(self, inner_html: str) -> str:
        left_cell, bottom_cell = (
            self._repeat(0, 1, lambda: f"<td>{self._links()}</td>") for _ in range(2)
        )
        templates = [
            "<div>{}</div>",
            "<div>{}</div>",
            f"<table><tr>{left_cell}<td>{{}}</td></tr><tr>{bottom_cell}</tr></table>",
        ]
        if self._names_content:
            templates += [
                "<main>{}</main>",
                '<div id="content">{}</div>',
                '<div class="with-sidebar">{}</div>',
            ]
        return self._draw.choice(templates).format(inner_html)

    def _story(self) -> str:
        heading = self._main("h1", 1, 14) if self._draw.random() < 0.92 else ""
        if heading and self._names_content and self._draw.random() < 0.2:
            heading = (
                f'<header>{heading}<p class="byline">{self._words(2, 8)}</p></header>'
            )
        body = "".join(
            self._story_part()
            for _ in range(self._draw.choice([1, 1, 2, 3, 5, 8, 12, 30]))
        )
        if self._draw.random() < 0.3:
            body = f'<div class="{self._name("content") if self._names_content else "box"}">{body}</div>'
        article = heading + body + self._some(0.12, "sidebar", "footer", "comments")
        if not self._names_content:
            return self._draw.choice(["<div>{}</div>", "<div>{}</div>", "{}"]).format(
                article
            )
        if self._draw.random() < self._semantic_share:
            return self._draw.choice(
                ["<article>{}</article>"] * 4 + ["<main>{}</main>"]
            ).format(article)
        return f'<div class="{self._name("content")}">{article}</div>'

    def _story_part(self) -> str:
        weighted_generators = [
            (24, lambda: self._main("p", 1, 200)),
            (3, lambda: self._main(self._draw.choice(["h2", "h3"]), 1, 10)),
            (
                2,
                lambda: f"<ul>{self._repeat(2, 5, lambda: self._main('li', 1, 30))}</ul>",
            ),
            (
                1,
                lambda: f"<table><tr>{self._repeat(2, 4, lambda: self._main('td', 1, 8))}</tr></table>",
            ),
            (1, lambda: f"<blockquote>{self._main('p', 5, 60)}</blockquote>"),
            (
                2,
                lambda: self._main(
                    self._draw.choice(["pre", "blockquote", "figcaption", "div"]), 3, 80
                ),
            ),
            (
                1,
                lambda: f"<section>{self._main('h2', 1, 8)}{self._repeat(1, 3, self._story_part)}</section>",
            ),
            (
                2,
                lambda: self._clutter(
                    self._draw.choice(["advert", "advert", "sidebar", "form", "notice"])
                ),
            ),
        ]
        weights, generators = zip(*weighted_generators, strict=True)
        return self._draw.choices(generators, weights)[0]()

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, 4) if self._draw.random() < 0.15 else ""
        self.main_blocks.append(f"{text} {link_text}".strip())
        return f"<{tag}>{text} <a>{link_text}</a></{tag}>"

    def _some(self, probability: float, *groups: str) -> str:
        return "".join(
            self._clutter(group)
            for group in groups
            if self._draw.random() < probability
        )

    def _links(self) -> str:
        if self._draw.random() < 0.3:
            separator = self._draw.choice([" | ", "<br>"])
            return self._repeat(1, 7, lambda: f"<a>{self._words(1, 3)}</a>{separator}")
        return f"<ul>{self._repeat(1, 6, lambda: f'<li><a>{self._words(1, 6)}</a></li>')}</ul>"

    def _blurb(self, max_words: int = 60) -> str:
        return self._draw.choice(["{} ", "<p>{}</p>", "<div>{}</div>"]).format(
            self._words(2, max_words)
        )

    def _comment(self) -> str:
        templates = [
            '<div class="comment">{}</div>',
            "<article>{}</article>",
            '<div class="text">{}</div>',
            "<li>{}</li>",
        ]
        return self._draw.choice(templates).format(
            self._repeat(1, 2, lambda: self._blurb(150))
        )

    def _nameless(self) -> str:
        """Generate boilerplate prose that can only be identified by its position next to a titled article."""
        heading = self._repeat(0, 1, lambda: f"<h3>{self._words(1, 4)}</h3>")
        return f"<div>{heading}{self._repeat(1, 3, lambda: self._blurb(150))}</div>"

    def _clutter(self, group: str) -> str:
        heading = self._repeat(0, 1, lambda: f"<h3>{self._words(1, 4)}</h3>")
        site_name = self._draw.choice(["<h1>{}</h1>", "<div>{}</div>"]).format(
            self._words(1, 5)
        )
        generate_teaser = self._draw.choice([self._links, self._blurb, self._comment])
        inner_html = {
            "menu": self._links,
            "header": lambda: site_name
            + self._repeat(0, 1, self._blurb)
            + self._some(0.4, "menu"),
            "sidebar": lambda: heading + self._repeat(1, 2, generate_teaser),
            "footer": lambda: self._repeat(0, 1, self._links) + self._blurb(),
            "comments": lambda: heading + self._repeat(1, 5, self._comment),
        }.get(group, lambda: self._repeat(1, 2, self._blurb))()
        if group in _SEMANTIC_TAGS and self._draw.random() < self._semantic_share:
            return f"<{_SEMANTIC_TAGS[group]}>{inner_html}</{_SEMANTIC_TAGS[group]}>"
        if group in ("menu", "sidebar", "footer") and not self._names_links:
            return f"<div>{heading}{self._links()}</div>"
        return f'<div class="{self._name(group)}">{inner_html}</div>'
