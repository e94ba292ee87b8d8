"""Check that parsing CSV block by block matches parsing the whole input. All test data is synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.sources import blocks
from tests.support import csv_bytes

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\r",
    "\r\n",
    "a",
    " ",
    "\\",
    "\xe9",
    "\0",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
]
any_text = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map("".join)
block_sizes = st.sampled_from([1, 2, 5, 17, 1000])
many_examples = settings(
    max_examples=1500, deadline=None, derandomize=True, database=None
)


def _assert_matches_unsplit_read(content, block_bytes):
    expected = list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))
    csv_blocks = list(blocks.split_csv_blocks(io.BytesIO(content), block_bytes))
    records = []
    for block in csv_blocks:
        assert (block["header_cells"], block["records_before"]) == (
            expected[0],
            len(records),
        )
        records += blocks.split_cells(block["text"]).to_pylist()
        assert block["records_before"] + block["num_rows"] == len(records)
        lines = blocks.split_records(block["text"]).to_pylist()
        parsed_lines = [
            next(csv.reader(io.StringIO(line, newline=""))) for line in lines
        ]
        assert parsed_lines == records[block["records_before"] :]
    assert bool(csv_blocks) == bool(expected)
    assert records == [record for record in expected[1:] if record]


@many_examples
@given(any_text, block_sizes)
def test_parses_csv_with_stray_and_unclosed_quotes(text, block_bytes):
    _assert_matches_unsplit_read(text.encode(), block_bytes)


@settings(many_examples, max_examples=300)
@given(
    st.lists(st.tuples(any_text, any_text), max_size=6),
    block_sizes,
    st.sampled_from(["\n", "\r\n"]),
)
def test_parses_well_formed_csv(records, block_bytes, line_end):
    _assert_matches_unsplit_read(csv_bytes(*records, line_end=line_end), block_bytes)


def test_block_sizes_stay_near_target():
    content = csv_bytes(
        ["id", "note"], *([row_id, "two\nlines"] for row_id in range(5000))
    )
    sizes = [
        len(block["text"])
        for block in blocks.split_csv_blocks(io.BytesIO(content), 1000)
    ]
    assert len(sizes) > 80 and max(sizes) < 1030


def test_invalid_utf8_in_later_block_raises():
    with pytest.raises(ValueError, match="utf-8"):
        list(
            blocks.split_csv_blocks(io.BytesIO(b"id\n" + b"1\n" * 100 + b"caf\xe9"), 16)
        )


def test_handles_very_large_record():
    *_, last_block = blocks.split_csv_blocks(
        io.BytesIO(b'id\n"' + b"x" * (130 << 20) + b'"')
    )
    assert last_block["num_rows"] == 1 and len(last_block["text"]) > 130 << 20
