"""Tests for legacy text ingestion and report export. The malformed lines and values are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from tests.support import assert_same_rows
from tieout import VerificationError, align
from tieout.functions import parsing
from tieout.jobs import exports
from tieout.jobs.typed_load import typed_load_diff
from tieout.queries.insurer import LEDGER_EXPORT
from tieout.sources.reports import read_report, write_report


@pytest.fixture
def delivery(frame):
    def make_lines_df(**files):
        rows = [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]
        return frame("file_name string, line_no int, raw_line string", *rows)

    return make_lines_df


def test_bad_lines_are_quarantined_with_location_and_reason(delivery, workspace):
    reasons = {
        "  ": "blank line",
        "X;1;;;;;": "unknown line type",
        "D;1;;;;": "wrong number of fields",
        "D;-1;;;;;": "invalid contract_id",
        "D;;30.02.2024;;;;": "invalid booked_on",
        "D;;;;1.50;;": "invalid amount",
    }
    lines_df = delivery(
        f=[*reasons, "H;LEDGER;1", " D ; 007 ;29.02.2024; fee ;-0,50;;", "T;junk"]
    )
    result = exports.load_export(lines_df, LEDGER_EXPORT, workspace)
    assert result.line_counts == {"good": 1, "bad": 6, "skipped": 2}
    assert_same_rows(
        workspace.read("good_lines"),
        [(7, date(2024, 2, 29), "fee", Decimal("-0.50"), None, None)],
    )
    expected = [
        ("f", line_no, reason, line)
        for line_no, (line, reason) in enumerate(reasons.items(), start=1)
    ]
    assert_same_rows(workspace.read("quarantined_lines"), expected)


def test_files_failing_trailer_validation_are_listed_for_resending(delivery, workspace):
    detail = "D;1;;;1,50;;"
    lines_df = delivery(
        fine=[detail, "T;1;1,50"],
        cut=[detail],
        twice=[detail, "T;1;1,50", "T;1;1,50"],
        short=[detail, "T;2;3,00"],
        altered=[detail, "T;1;1,51"],
    )
    exports.check_deliveries(lines_df, LEDGER_EXPORT, workspace)
    expected = {
        "cut": "no_trailer",
        "twice": "no_trailer",
        "short": "count_differs",
        "altered": "total_differs",
    }
    assert_same_rows(workspace.read("files_to_resend"), expected.items())


def test_invalid_text_differs_from_null_and_is_quarantined_even_if_unmatched(
    frame, workspace
):
    left = frame("k int, n int", (1, None), (2, None), (3, 4))
    right = frame(
        "k int, NUMBER string", (1, "junk"), (2, "  "), (3, " 04"), (9, "4.0")
    )
    pair = align(left, right, keys=["k"], right_map={"number": "n"})
    diff_df = typed_load_diff(pair, {"n": parsing.unsigned_integer(9)}, workspace)
    assert_same_rows(diff_df, [(1, "N", None, "junk", "INVALID")])
    assert_same_rows(
        workspace.read("quarantined_rows"),
        [(1, "junk", "NUMBER"), (9, "4.0", "NUMBER")],
    )


def test_report_round_trips_arbitrary_text(frame, workspace):
    edge_cases = [
        "",
        " ",
        '"',
        "\\",
        "n",
        "N",
        "0",
        ",",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        chr(0xFEFF),
    ]
    unicode_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x11000)]))
    texts = [
        None,
        unicode_chars,
        *("".join(parts) for parts in product(edge_cases, repeat=3)),
    ]
    df = frame(
        "first string, part string, last string", *((text, "p", text) for text in texts)
    )
    write_report(df, workspace, "part")
    assert_same_rows(read_report(workspace, df.schema), df)


def test_new_report_overwrites_all_previous_partitions(frame, workspace, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    left = frame("k int, a int, b int", (1, 0, 0))
    exports.export_diff_report(
        align(left, frame("k int, a int, b int", (1, 1, 0)), keys=["k"]), workspace
    )
    exports.export_diff_report(
        align(left, frame("k int, a int, b int", (1, 0, None)), keys=["k"]), workspace
    )
    (file,) = Path(workspace.path("report")).glob("*/*.csv")
    assert (file.parent.name, file.read_text()) == (
        "COL_NM=B",
        "k,VAL_1,VAL_2\n1,0,\\N\n",
    )


def test_report_export_raises_on_row_count_mismatch(frame, workspace, monkeypatch):
    monkeypatch.setattr(
        exports, "read_report", lambda *args: read_report(*args).limit(0)
    )
    pair = align(
        frame("k int, a int", (1, 0)), frame("k int, a int", (1, 1)), keys=["k"]
    )
    with pytest.raises(VerificationError, match="Wrote 1 rows"):
        exports.export_diff_report(pair, workspace)
