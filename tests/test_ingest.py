"""Tests for CSV I/O, table loading and sequential IDs. The edge-case strings are synthetic."""

import pytest
from pyspark.sql import functions as F

from peerwatch import Ledger
from peerwatch.ingest.export import csv_sink
from peerwatch.ingest.loading import (
    conform_tables,
    load_csv_tables,
    load_inferred_tables,
    table_load,
)
from peerwatch.ingest.numbering import assign_sequential_ids
from peerwatch.ingest.payment_files import csv_scan
from peerwatch.ingest.validation import transaction_validation
from peerwatch.sources.csv_files import read_csv, write_csv
from peerwatch.sources.outputs import save_csv
from peerwatch.sources.schemas import PAYMENT_FIELDS, RAW_TABLES, SchemaError
from tests.builders import (
    collect_by_key,
    make_df,
    merchant,
    payment,
    table,
    user,
    write_inputs,
)
from tests.compare import assert_same_rows, read_csv_records

CSV_EDGE_CASES = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    'a\\"b',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    numbers = [12345678.91, 0.0001, 1 / 3, -0.5, 1e-7, None]
    rows = [
        (text, number)
        for text in [*CSV_EDGE_CASES, "", "NA", None]
        for number in numbers
    ]
    saved_df = save_csv(
        make_df(spark, "text string, number double", rows), str(tmp_path), "t"
    )
    assert sorted(map(tuple, saved_df.collect()), key=repr) == sorted(rows, key=repr)
    assert not any(
        "E" in record["number"] for record in read_csv_records(tmp_path / "t.csv")
    )


def test_export_uses_minimal_quoting_and_overwrites_output(spark, tmp_path):
    edge_case_payment = payment(
        "2026-03-08 02:30:00.9", " u ", "", "-1.5", tx_id="#1", device_id='a\\"b\r'
    )
    for payments in ([payment(), payment()], [edge_case_payment]):
        csv_sink(
            spark, write_inputs(tmp_path, card_transactions=payments), str(tmp_path)
        )
    (file,) = (tmp_path / "exported_transactions.csv").glob("*.csv")
    assert file.read_bytes().decode() == (
        ",".join(PAYMENT_FIELDS)
        + '\n#1, u ,,2026-03-08 02:30:00,-1.50,online,approved,"a\\""b\r",normal\n'
    )


def test_load_preserves_values_and_converts_missing_tokens_to_null(spark, tmp_path):
    preserved_rows = [
        payment("2026-03-08 02:30:00.000001", device_id=text) for text in CSV_EDGE_CASES
    ] * 2
    null_token_rows = [payment(device_id=token) for token in ("", "NA", "None", None)]
    for name in RAW_TABLES:
        rows = preserved_rows + null_token_rows if name == "card_transactions" else []
        write_csv(table(spark, name, rows), f"{tmp_path}/{name}.csv")
    for _ in range(2):
        report = collect_by_key(
            load_csv_tables(spark, str(tmp_path), f"{tmp_path}/db"),
            "table_name",
            "column_name",
        )
    assert tuple(report["card_transactions", "device_id"])[2:] == (24, 4, 10)
    expected = preserved_rows + [{**row, "device_id": None} for row in null_token_rows]
    stored_df = spark.sql("SELECT * FROM card_transactions")
    assert_same_rows(
        stored_df.collect(), table(spark, "card_transactions", expected).collect()
    )


def test_invalid_header_in_any_file_leaves_stored_tables_unchanged(spark, tmp_path):
    for name in RAW_TABLES:
        write_csv(table(spark, name, []), f"{tmp_path}/{name}.csv")
    header = "user_id,signup_date,age,city,segment,risk_profile\n"
    records = "u1,,1200.0,,,\nu2,someday,4.5,,,\n"
    (tmp_path / "card_users.csv" / "a.csv").write_text(header + records)
    load_csv_tables(spark, str(tmp_path), f"{tmp_path}/db")
    assert sorted(spark.table("rejected_values").collect()) == [
        ("card_users", "u2", "age", "4.5"),
        ("card_users", "u2", "signup_date", "someday"),
    ]

    write_csv(table(spark, "merchants", [merchant()]), f"{tmp_path}/merchants.csv")
    (tmp_path / "card_users.csv" / "z.csv").write_text("user_id\nu3\n")
    with pytest.raises(SchemaError, match="header lacks signup_date"):
        load_csv_tables(spark, str(tmp_path), f"{tmp_path}/db")
    stored_df = spark.read.parquet(f"{tmp_path}/db/card_users.parquet").select(
        "user_id", "age"
    )
    assert sorted(stored_df.collect()) == [("u1", 1200), ("u2", None)]
    assert spark.read.parquet(f"{tmp_path}/db/merchants.parquet").isEmpty()


def test_numbers_with_mismatched_types_are_cast_or_quarantined(spark, tmp_path):
    amounts = [1.005, -2.675, 1e7, float("nan"), None, 1e17, float("inf")]
    ages = ["7", "-3.0", "1.2e3", "0.5", "3000000000", "old"]
    type_mismatches = {
        "card_transactions": ([payment()], "amount", F.lit(amounts)),
        "card_users": ([user()], "age", F.lit(ages)),
        "merchants": ([merchant()], "mcc", F.lit([5411.0, float("nan")])),
    }
    for name, (rows, column, values) in type_mismatches.items():
        raw_df = table(spark, name, rows).withColumn(column, F.explode(values))
        raw_df.write.parquet(f"{tmp_path}/{name}.parquet")
    report = collect_by_key(
        conform_tables(spark, str(tmp_path), f"{tmp_path}/db"),
        "table_name",
        "column_name",
    )
    assert report["card_transactions", "amount"][2:] == (7, 4, 2, 3, 9999998.33)
    assert report["card_users", "age"][2:] == (6, 3, 3, 3, 1204)
    assert report["merchants", "mcc"][2:] == (2, 1, 0, 1, 5411)
    assert report["merchants", "city"].value_total is None
    assert Ledger.read(spark, f"{tmp_path}/db").window().count() == 7


def test_schema_inference_picks_narrowest_common_type(spark, tmp_path):
    lines = ["n,gap,x.y,none,day", "+1,1,1e3,,2026-01-01", "-2,NA,.5,NA,7"]
    (tmp_path / "my-data.csv").write_text("\n".join(lines))
    (tmp_path / "empty.csv").write_text("nothing\n")
    report = collect_by_key(load_inferred_tables(spark, str(tmp_path)), "column_name")
    assert {
        name: (row.stored_type, row.value_total) for name, row in report.items()
    } == {
        "n": ("bigint", -1),
        "gap": ("double", 1),
        "x.y": ("double", 1000.5),
        "none": ("double", 0),
        "day": ("string", 11),
        "nothing": ("string", 0),
    }
    assert spark.sql("SELECT sum(n) FROM `my-data`").first()[0] == -1


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    file = tmp_path / "t.csv"
    file.write_text(
        '\N{BOM}extra,n,day\r\nx,"NA",2026-01-02\r\ny,7,someday\r\n', encoding="utf-8"
    )
    df = read_csv(spark, str(file), {"day": "date", "n": "int"})
    assert [(str(day), n) for day, n in df.collect()] == [
        ("2026-01-02", None),
        ("None", 7),
    ]
    with pytest.raises(SchemaError, match="header lacks amount"):
        read_csv(spark, str(file), {"n": "int", "amount": "int"})


def test_schema_inference_ignores_null_tokens(spark, tmp_path):
    file = tmp_path / "t.csv"
    file.write_text("n,x,at,name,none\n1,2,2026-03-08 02:30:00,a,\nNA,2.5,null,3,\n")
    df = read_csv(spark, str(file))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert df.agg(F.sum("n"), F.sum("x"), F.count("at")).first() == (1, 4.5, 1)


def test_loaded_table_supports_partition_pruning(spark, tmp_path):
    payments = [payment("2025-01-01"), payment("2026-03-01"), payment(None)]
    input_dir = write_inputs(tmp_path / "in", card_transactions=payments)
    counts_df = table_load(spark, input_dir, f"{tmp_path}/db")
    assert collect_by_key(counts_df, "table_name")["card_transactions"].row_count == 3
    window_df = Ledger.read(spark, f"{tmp_path}/db").window()
    assert window_df.count() == 1
    assert (
        "PartitionFilters: [isnotnull(tx_date"
        in window_df._jdf.queryExecution().toString()
    )


def test_load_refuses_to_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="replace the inputs"):
        table_load(spark, write_inputs(tmp_path), f"{tmp_path}/.")


def test_malformed_lines_are_quarantined_unmodified(spark, tmp_path):
    texts = [
        "t1,u,m,2026-02-30 10:00:00,1.5,,approved,d,",
        '\N{BOM}t2,u,m,,1,"c"x,,,\r',
        "",
    ]
    lines = [
        {"line_id": i, "file_name": "f.csv", "line_no": i + 1, "line_text": text}
        for i, text in enumerate(texts)
    ]
    (record,) = csv_scan(
        spark, write_inputs(tmp_path, tx_csv_lines=lines), str(tmp_path)
    ).collect()
    assert (record.tx_id, record.tx_timestamp, float(record.amount)) == (
        "t1",
        None,
        1.5,
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/malformed_lines.parquet")
    assert [row.asDict() for row in quarantined_df.collect()] == [lines[1]]


def test_every_transaction_is_accepted_or_quarantined_once(
    spark, awkward_dir, tmp_path
):
    transaction_validation(spark, awkward_dir, str(tmp_path))
    accepted_ids, quarantined_ids = (
        set(
            collect_by_key(
                spark.read.parquet(f"{tmp_path}/{name}_transactions.parquet"), "tx_id"
            )
        )
        for name in ("accepted", "quarantined")
    )
    all_ids = {
        row.tx_id for row in Ledger.read(spark, awkward_dir).transactions.collect()
    }
    assert accepted_ids and quarantined_ids and not accepted_ids & quarantined_ids
    assert accepted_ids | quarantined_ids == all_ids


def test_duplicate_rows_get_consecutive_positions(spark, tiny_slices):
    payments = [payment(None, tx_id="a"), payment("2026-01-01", tx_id="c")]
    payments += [payment("2026-01-02", tx_id="b")] * 100
    numbered_df = assign_sequential_ids(
        table(spark, "card_transactions", payments), run_length=7
    )
    rows = collect_by_key(numbered_df, "position")
    assert [rows[position].tx_id for position in range(1, 103)] == [
        "c",
        *["b"] * 100,
        "a",
    ]
    assert rows[102].new_tx_id == "T0000102"
