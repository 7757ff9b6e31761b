"""Tests for parsing and staging CSV records and files. Malformed test records are intentional."""

from calendar import monthrange
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from ordermart.operators.frames import literal_frame
from ordermart.schemas.staging import (
    CSV_RECORDS_SCHEMA,
    ITEMS,
    REVIEWS,
    SELLERS,
    STAGING_TABLES,
    TRANSLATIONS,
)
from ordermart.sources.csv_files import read_csv_files
from ordermart.sources.scratch import Scratch
from ordermart.staging.area import StagingArea, summarize_content
from ordermart.staging.load import MalformedFileError, stage_files, stage_records
from ordermart.staging.records import (
    validate_records,
    malformed,
    to_typed_rows,
    filter_well_formed,
)
from tests.helpers import assert_same_rows, settings
from tests.marketplace import (
    to_csv_record_rows,
    to_csv_record,
    make_dirty_tables,
    make_single_order_export,
    write_csv_files,
)

ITEM_VALIDATION_CASES = {
    ",,,,,,": (None, None),
    '"o","1","","s","2024-02-29","1.","2"': ("value", "price"),
    'o,1,"p,s,2024-01-01,1,2': ("quoting", None),
    'o,1,"p"x,s,2024-01-01,1,2': ("quoting", None),
    'o,1,p"x,s,2024-01-01,1,2': ("quoting", None),
    'o,1, "p",s,2024-01-01,1,2': ("quoting", None),
    'o,1,"p\\"",s,2024-01-01,1,2': ("quoting", None),
    "o,1,p,s,2024-01-01,1,2\n": ("quoting", None),
    "o,1,p,s,2024-01-01,1,2,": ("field_count", None),
    "o,x,p,s,2024-01-01,1": ("field_count", None),
    "": ("field_count", None),
    'o,"",p,s,,,': ("value", "order_item_id"),
    "o,1.5,p,s,,x,": ("value", "order_item_id"),
    "o,+1,p,s,,,": ("value", "order_item_id"),
    "o, 1,p,s,,,": ("value", "order_item_id"),
    "o,2147483648,p,s,,,": ("value", "order_item_id"),
    "o,-2147483648,p,s,,,": (None, None),
    "o,1,p,s,2023-02-29,,": ("value", "shipping_limit_date"),
    "o,1,p,s,2024-01-01 24:00:00,,": ("value", "shipping_limit_date"),
    "o,1,p,s,2024-01-01 23:59:60,,": ("value", "shipping_limit_date"),
    "o,1,p,s,2024-01-01T10:00:00,,": ("value", "shipping_limit_date"),
    "o,1,p,s,2024-1-1,,": ("value", "shipping_limit_date"),
    "o,1,p,s,,1e3,": ("value", "price"),
    "o,1,p,s,,.5,": ("value", "price"),
    "o,1,p,s,,9999999999.994,9999999999.995": ("value", "freight_value"),
}


def csv_records(spark, files):
    return literal_frame(spark, to_csv_record_rows(files), CSV_RECORDS_SCHEMA)


def parse_typed_rows(spark, table, *records):
    validated_df = validate_records(csv_records(spark, {(table.name, "f"): records}))
    return to_typed_rows(filter_well_formed(validated_df), table)


@pytest.fixture
def area(spark, output_dir):
    return StagingArea(spark, output_dir)


def test_validation_reports_first_failure_reason_per_record(spark):
    validated_rows = validate_records(
        csv_records(spark, {(ITEMS.name, "f"): ITEM_VALIDATION_CASES})
    ).collect()
    actual = {
        row.record: (row.reason, row.bad_column)
        for row in validated_rows
        if row.record_no > 1
    }
    assert actual == ITEM_VALIDATION_CASES


def test_numbers_parse_exactly_regardless_of_padding(spark):
    zeros, nines = "0" * 60, "9" * 60
    parsed_df = parse_typed_rows(
        spark,
        ITEMS,
        "a,007,,,0001-01-01,12.345,-7.505",
        f"b,{zeros}1,,,2024-03-10 02:30:00,{zeros}1.004{nines},-0.001",
    )
    assert_same_rows(
        parsed_df.drop("product_id", "seller_id"),
        [
            ("a", 7, datetime(1, 1, 1), Decimal("12.35"), Decimal("-7.51")),
            ("b", 1, datetime(2024, 3, 10, 2, 30), Decimal("1.00"), Decimal("0.00")),
        ],
    )


def test_accepts_only_integers_in_int32_range(spark):
    boundary_values = {
        2**31 + step * 10**power for step in range(-9, 10) for power in range(11)
    }
    numbers = [*boundary_values, *(-number for number in boundary_values), 0]
    parsed_df = parse_typed_rows(
        spark, ITEMS, *(f",{number},,,,," for number in numbers)
    )
    assert_same_rows(
        parsed_df.select("order_item_id"),
        [(n,) for n in numbers if -(2**31) <= n < 2**31],
    )


def test_accepts_only_valid_calendar_dates(spark):
    candidates = [
        *product([2023], range(14), range(33)),
        *((year, 2, 29) for year in range(2500)),
    ]
    valid_dates = [
        (y, m, d)
        for y, m, d in candidates
        if y and 1 <= m <= 12 and 1 <= d <= monthrange(y, m)[1]
    ]
    parsed_df = parse_typed_rows(
        spark, ITEMS, *(f",,,,{y:04d}-{m:02d}-{d:02d},," for y, m, d in candidates)
    )
    assert_same_rows(
        parsed_df.select("shipping_limit_date"),
        [(datetime(*ymd),) for ymd in valid_dates],
    )


def test_long_text_is_preserved_verbatim(spark):
    review = (" r ", "NULL", 9, "", 'a, "b"\r\n\\ \U0001f44d' * 20_000, None, None)
    assert_same_rows(
        parse_typed_rows(spark, REVIEWS, to_csv_record(REVIEWS.name, review)), [review]
    )


def parse_fields_manually(record):
    """Parse a CSV record into fields character by character; return None on invalid quoting."""
    values, state = [None], "start"
    for character in record:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            values[-1], state = values[-1] + character, "quoted"
        elif character == ",":
            values, state = [*values, None], "start"
        elif state == "start" and character == '"':
            values[-1], state = "", "quoted"
        elif state == "closed" or character in '"\r\n':
            return None
        else:
            values[-1], state = (values[-1] or "") + character, "plain"
    return None if state == "quoted" else values


def test_all_short_records_match_reference_parser(spark):
    records = [
        "".join(chars)
        for length in range(8)
        for chars in product('é,"\n', repeat=length)
    ]
    validated_df = validate_records(
        csv_records(spark, {(TRANSLATIONS.name, "f"): records})
    )
    expected_fields = {record: parse_fields_manually(record) for record in records}
    valid_records = {
        record: values
        for record, values in expected_fields.items()
        if values and len(values) == 2
    }
    assert_same_rows(
        to_typed_rows(filter_well_formed(validated_df), TRANSLATIONS, keep=["record"]),
        [(record, *values) for record, values in valid_records.items()],
    )
    assert_same_rows(
        malformed(validated_df).select("record", "reason"),
        [
            (record, "field_count" if expected_fields[record] else "quoting")
            for record in expected_fields.keys() - valid_records
        ],
    )


def test_malformed_record_rejects_only_its_own_file(spark, area):
    files = {
        (SELLERS.name, "good"): ["a,1,x,SP"] * 2,
        (SELLERS.name, "bad"): ["b,1,x,SP", "c,x,,"],
    }
    stage_records(csv_records(spark, files), area)
    assert_same_rows(area.read()[SELLERS], [("a", 1, "x", "SP")] * 2)
    assert_same_rows(
        area.quarantine().read().select("record", "reason"), [("c,x,,", "value")]
    )


def test_failed_strict_load_leaves_staging_unchanged(spark, area):
    stage_records(csv_records(spark, {(SELLERS.name, "f"): ["a,1,x,SP"]}), area)
    with pytest.raises(MalformedFileError, match="second.csv"):
        stage_records(
            csv_records(spark, {(SELLERS.name, "second.csv"): ["b"]}), area, strict=True
        )
    assert_same_rows(area.read()[SELLERS], [("a", 1, "x", "SP")])


def test_csv_files_round_trip_and_overwrite_staging(area, tmp_path):
    tables = make_dirty_tables()
    stage_files(write_csv_files(tmp_path / "earlier", make_single_order_export()), area)
    stage_files(write_csv_files(tmp_path / "later", tables), area)
    for table in STAGING_TABLES:
        assert_same_rows(area.read()[table], tables[table.name])

    def summarize_rows(rows):
        cells = [cell for row in rows for cell in row]
        char_count = sum(len(cell) for cell in cells if isinstance(cell, str))
        return len(rows), len(set(rows)), cells.count(None), cells.count(""), char_count

    expected = [
        (table.name, *summarize_rows(tables[table.name])) for table in STAGING_TABLES
    ]
    assert_same_rows(summarize_content(area.read()), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_preserved_across_file_splits(spark, tmp_path, line_end):
    texts = [
        "plain",
        "a\nb",
        '"\n"\n\n"',
        "\r\n",
        'like\nr,o,1,"a","record",,\n',
        "x\n" * 200,
    ]
    reviews = [
        (f"r{n}", "o", 1, texts[n % 5], texts[n % 6], None, None) for n in range(60)
    ]
    csv_dir = write_csv_files(tmp_path, {REVIEWS.name: reviews}, line_end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}), Scratch(
        spark
    ) as scratch:
        records = read_csv_files(csv_dir, {REVIEWS: "*reviews*"}, scratch).collect()
    sorted_records = [
        row.record for row in sorted(records, key=lambda row: row.record_no)
    ]
    assert sorted_records[1:] == [
        to_csv_record(REVIEWS.name, review) for review in reviews
    ]


def test_unclosed_quotes_do_not_merge_lines_beyond_record_size_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ordermart.sources.csv_files.LONGEST_RECORD_BYTES", 1000)
    lines = ["header", 's,1,"x,SP', *["s,1,x,SP"] * 300, 's,1,"x,SP']
    (tmp_path / "shops.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}), Scratch(
        spark
    ) as scratch:
        records_df = read_csv_files(str(tmp_path), {SELLERS: "shops.csv"}, scratch)
        assert_same_rows(
            records_df.select("record_no", "record"), enumerate(lines, start=1)
        )
        malformed_df = malformed(validate_records(records_df)).select(
            "record_no", "reason"
        )
        assert_same_rows(malformed_df, [(2, "too_long"), (303, "quoting")])


@pytest.mark.parametrize("split_bytes", ["900", "1100"])
def test_record_size_limit_is_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr("ordermart.sources.csv_files.LONGEST_RECORD_BYTES", 1000)
    reviews = [(f"r{n}", "o", 1, "a\nb", "two\nlines", None, None) for n in range(400)]
    csv_dir = write_csv_files(tmp_path, {REVIEWS.name: reviews})
    split_settings = settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes})
    with split_settings, Scratch(spark) as scratch:
        validated_df = validate_records(
            read_csv_files(csv_dir, {REVIEWS: "*reviews*"}, scratch)
        )
        assert_same_rows(
            to_typed_rows(filter_well_formed(validated_df), REVIEWS), reviews
        )


def test_missing_file_fails_load(area, tmp_path):
    (tmp_path / "customers.csv").write_text("header\n")
    with pytest.raises(FileNotFoundError, match="sellers"):
        stage_files(str(tmp_path), area)


@pytest.mark.parametrize(
    ("record", "reason"), [(b's,1,"open,SP', "quoting"), (b"s,1,s\xe3o,SP", "encoding")]
)
def test_malformed_file_fails_load_and_reports_line_number(
    area, tmp_path, record, reason
):
    csv_dir = write_csv_files(tmp_path / "csv", make_single_order_export())
    (tmp_path / "csv" / "more_sellers.csv").write_bytes(
        b"header\ns,1,x,SP\n%s\nt,1,x,SP" % record
    )
    with pytest.raises(MalformedFileError, match="more_sellers.csv"):
        stage_files(csv_dir, area)
    assert_same_rows(
        area.quarantine().read().select("record_no", "reason"), [(3, reason)]
    )
    assert area.read()[SELLERS].isEmpty()
