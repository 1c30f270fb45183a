"""Main text of small pages made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexrec.llm.html_text import extracted, main_text

TEXT = "Nobody in the village had seen so much snow before."


@pytest.mark.parametrize(
    "page, expected",
    [
        # A teaser is an article element of its own, but not the page's.
        (f"<article><p>{TEXT}</p></article><aside><article><h3>Read on</h3><p>{TEXT}</p></article></aside>", TEXT),
        (f"<article><aside><p>{TEXT}</p></aside><p>Snow.</p></article>", "Snow."),
        (f"<header><p>{TEXT}</p></header><article><header><h1>Snow</h1><nav>Up</nav></header><p>{TEXT}</p></article>", f"Snow {TEXT}"),
        (f'<div class="content no-sidebar"><p>{TEXT}</p></div>', TEXT),
        (f'<div class="content"><p>{TEXT}</p></div><div class="left sidebar"><p>{TEXT}</p></div>', TEXT),
        (f"<form><main><p>{TEXT}</p></main></form>", TEXT),
        ("<article><ul><li><a href=/a>One</a><li>Two &lt;3</ul></article>", "One Two <3"),
    ],
)
def test_parts_of_a_page(page, expected):
    assert main_text(page) == expected


def test_neighbours_decide_on_short_blocks():
    links = "<div><a href=/a>Older news of the valley</a></div>"
    between = f"<p>{TEXT}</p><div>It fell for days.</div><p>{TEXT}</p>"
    before_links = f"<p>{TEXT}</p><div>It fell for days.</div>{links}"
    assert main_text(between) == f"{TEXT} It fell for days. {TEXT}"
    assert main_text(before_links) == TEXT


def test_pages_in_a_table(spark):
    long = " ".join([TEXT] * 20_000)
    rows = [(None, None), (1, ""), (2, f"<p>{TEXT}</p>"), (2, f"<p>{TEXT}</p>"), (3, f"<article><p>{long}</p></article>"), (4, "<article><p>cut off <b")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = [r.text for r in pages.select("page_id", extracted(F.col("html")).alias("text")).orderBy("page_id").collect()]
    assert found == ["", "", TEXT, TEXT, long, "cut off"]
    assert pages.limit(0).select(extracted(F.col("html"))).count() == 0
