"""Tapped joins are computed once each, and joins without rows read as empty tables."""

from __future__ import annotations

import tempfile


def test_files_with_any_line_ending(spark):
    """Made-up files with all three kinds of line ends."""
    from lexrec.plans.word_jobs import rank_words_from_files

    folder = tempfile.mkdtemp(prefix="run-")
    with open(f"{folder}/book.txt", "w", newline="") as book, open(f"{folder}/words.csv", "w", newline="") as words:
        book.write("Paint paint\rPAINTER\r\neat\nrepaint")
        words.write("paint,colour\rrepaint,again\r\nbad line\npaint,cover")
    found = rank_words_from_files(spark, f"{folder}/book.txt", f"{folder}/words.csv").where("job <> 'job1'").collect()
    assert sorted(tuple(r) for r in found if r.job == "job2") == [("job2", "eat", 1, None)]
    assert sorted(tuple(r)[1:] for r in found if r.job == "job3") == [
        ("PAINT", 2, "COLOUR"), ("PAINT", 2, "COVER"), ("PAINTER", 1, "null"), ("REPAINT", 1, "AGAIN"),
    ]
