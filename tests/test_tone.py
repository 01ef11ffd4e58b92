"""Test lexicon sentiment against hand-calculated results and SQL. The comments are synthetic."""

import pyarrow.parquet as pq
import pytest

from clipyard.definitions import load_definition
from clipyard.model import ENGLISH_COMMENTS, TONE_LEXICON
from clipyard.plans.tone import lexicon_sentiment, tone_drivers
from tests.builders import arrow_table, write_tables
from tests.compare import assert_matches_sql, assert_rows_equal

LEXICON_ENTRIES = [
    *[("good", -9, True), ("good", 2, None), ("bad", -2, False), ("👍", 1, False)],
    *[
        ("not", None, True),
        ("can't", 0, True),
        ("wait", -1, False),
        ("can't wait", 3, False),
    ],
    *[("well done", 2, False), ("done badly", -3, False), ("bad weather", None, None)],
    *[("", 5, False), (None, 5, False), (".", 5, True), ("good . bad", 5, False)],
]
EXPECTED_POLARITY = {
    "GOOD": 1,
    "": 0,
    "not good": -1,
    "not, good": 1,
    "not<br>good": 1,
    "not a b c d good": -1,
    "not a b c d e good": 1,
    "not 👍👍": 1,
    "I can&#39;t wait": 1,
    "can’t wait so good": 1,
    "can't. wait": -1,
    "well done badly": -1,
    "bad weather": 0,
    "good. bad": 0,
    "'good'": 1,
    "good's goodness": 0,
}
SQL_DEFINED_JOBS = [
    (lexicon_sentiment, "tone_by_video"),
    (tone_drivers, "strongest_terms_by_channel"),
]


def write_comment_tables(folder, comments, entries=LEXICON_ENTRIES, english=None):
    """Write (id, video, text) comments, the lexicon, and one channel with the commented videos."""
    video_ids = sorted({video_id for _, video_id, _ in comments} - {None})
    path = write_tables(
        folder,
        channels=[("c",)],
        playlists=[("p", "c")],
        playlist_items=[("c", "p", video_id) for video_id in video_ids],
        videos=[(video_id,) for video_id in video_ids],
        video_comments=comments,
    )
    lexicon_rows = [(index, *entry) for index, entry in enumerate(entries)]
    for spec, rows in ((TONE_LEXICON, lexicon_rows[::-1]), (ENGLISH_COMMENTS, english)):
        if rows is not None:
            pq.write_table(arrow_table(spec, rows), folder / f"{spec.name}.parquet")
    return path


def test_sentiment_handles_phrases_negations_and_revised_entries(
    spark, many_partitions, tmp_path
):
    polarity_by_text = {**EXPECTED_POLARITY, "a'" * 20_000 + " not bad," * 20_000: 1}
    comments = [(f"m{n}", f"v{n}", text) for n, text in enumerate(polarity_by_text)]
    result_df = lexicon_sentiment(
        spark, write_comment_tables(tmp_path, comments)
    ).dropna(subset="video_id")
    expected = [
        (f"v{n}", polarity) for n, polarity in enumerate(polarity_by_text.values())
    ]
    assert_rows_equal(result_df.selectExpr("video_id", "positive - negative"), expected)


def test_term_is_counted_once_per_comment(spark, tmp_path):
    comments = [
        ("m1", "v", "good good"),
        ("m1", "v", "good, not good"),
        ("m2", "v", "bad"),
    ]
    comments += [(None, "v", "bad"), ("m3", None, "bad"), ("m4", "v", None), *comments]
    folder = write_comment_tables(
        tmp_path, comments, english=[("m5", "v", "good 👍, can't wait")]
    )
    expected = [
        ("c", "praise", "good", False, 2, 4, 1),
        ("c", "praise", "can't wait", False, 1, 3, 2),
        ("c", "blame", "bad", False, 1, -2, 1),
        ("c", "blame", "good", True, 1, -2, 2),
    ]
    assert_rows_equal(tone_drivers(spark, folder, top=2), expected)
    assert_matches_sql(
        lexicon_sentiment(spark, folder), folder, load_definition("tone_by_video")
    )


def test_empty_lexicon_classifies_all_comments_as_neutral(spark, tmp_path):
    folder = write_comment_tables(tmp_path, [("m", "v", "good.")], entries=[])
    expected = [("c", video_id, 1, 0, 1, 0, 0.0) for video_id in ("v", None)]
    assert_rows_equal(lexicon_sentiment(spark, folder), expected)
    assert tone_drivers(spark, folder).collect() == []


@pytest.mark.parametrize("job, name", SQL_DEFINED_JOBS)
def test_job_matches_sql_definition(spark, sample, job, name):
    assert_matches_sql(job(spark, sample), sample, load_definition(name))
