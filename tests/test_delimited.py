"""Compare the delimited file reader with a pure Python reference parser on synthetic malformed files."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quartermill.sources import delimited
from quartermill.sources.landing import LandingFolder
from tests.compare import assert_rows_equal, rows_of
from tests.feeds import put

SPECIAL_CHARS = ["\x00", "\x1a", "\x1c", "\x85", "\xa0", "\xe5", "x\xa0"]
TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "b ",
        " ",
        "\t",
        "\t",
        "\n",
        "\n",
        "\n",
        "\r\n",
        '"',
        "\\",
        "#",
        ",",
        *SPECIAL_CHARS,
    ]
)
TEXTS = st.lists(TEXT_FRAGMENTS, max_size=25).map("".join)


def parse_expected_lines(file_name, text):
    lines = [line.split("\t") for line in re.split(r"\r?\n", text) if line.strip()]
    header = [field.strip() for field in lines[0]] if lines else []
    return [(file_name, header, fields) for fields in [None, *lines[1:]]]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=60, max_size=60))
def test_split_and_whole_file_reads_return_same_lines(spark, tmp_path_factory, texts):
    landing_dir = tmp_path_factory.mktemp("files")
    files = {f"file {i}": text for i, text in enumerate(texts)}
    put(landing_dir, {name: text.encode("latin-1") for name, text in files.items()})
    expected = [
        line
        for name, text in files.items()
        for line in parse_expected_lines(name, text)
    ]
    for split_bytes in (0, 4, 1_000):
        lines_df = delimited.read_lines(
            LandingFolder(spark, str(landing_dir), split_bytes), "*"
        )
        assert_rows_equal(lines_df.drop("line_no"), expected)
    chunked_df = delimited.parse_lines_in_chunks(
        LandingFolder(spark, str(landing_dir)).files("*"), lines_per_piece=2
    )
    assert_rows_equal(chunked_df, rows_of(lines_df))


def test_split_read_fails_if_file_is_replaced(spark, folder):
    put(folder, {"file": "header\nold line\n"})
    landing = LandingFolder(spark, str(folder), split_bytes=4)
    lines_df = delimited.read_lines(landing, "*")
    put(folder, {"file": "header\nanother line\n"})
    with pytest.raises(Exception, match="replaced while"):
        lines_df.collect()
