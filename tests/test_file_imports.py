"""Tests for ingesting CSV and JSON files and upserting them into stored tables. The malformed files are synthetic."""

import json
import random
import re

import numpy as np
import pandas as pd
import pytest

from stallsight.functions.text import NULL_MARKERS
from stallsight.plans import imports
from stallsight.plans.site_sql import (
    CATEGORY_LABELS_SQL,
    LABELLED_LISTINGS_SQL,
    VECTOR_INDEX_SQL,
)
from stallsight.sources import csv_exports
from stallsight.sources.csv_exports import (
    IMAGE_HEADERS,
    PRODUCT_HEADERS,
    read_image_exports,
)
from stallsight.sources.sinks import KeyedTable, read_output
from stallsight.workspace import create_local_df
from tests.support import (
    assert_same_rows,
    timestamp_at,
    index_by_key,
    load,
    run_sql,
    tuples,
    vector,
    write_tables,
)

HEADER = "id,product_name,category,product_description,price,location\n"


def parse_csv_reference(content: str) -> list[list[str]] | None:
    """Parse CSV one character at a time, returning None if the file must be rejected."""
    rows, fields, state = [], [""], "line"
    for char in content + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif char == "\n":
            rows += [fields] * (state != "line")
            fields, state = [""], "line"
        elif char == ",":
            fields, state = [*fields, ""], "field"
        else:
            fields[-1] += char
            state = "plain"
    return (
        None
        if state == "quoted" or any(len(row) > len(rows[0]) for row in rows)
        else rows
    )


def expected_records(files: dict[str, str], headers: dict[str, str]) -> list[dict]:
    records = []
    for path, content in files.items():
        header, *rows = parse_csv_reference(content) or [[]]
        for record_no, row in enumerate(rows):
            values = dict(
                reversed(list(zip((name.replace("\r", "") for name in header), row)))
            )
            selected_fields = {
                name: None if values.get(source, "") in NULL_MARKERS else values[source]
                for name, source in headers.items()
            }
            records.append(
                {"file_path": path, "record_no": record_no, **selected_fields}
            )
    return records


def expected_embeddings(files: dict[str, str]) -> list[dict]:
    records = {}
    for path, content in files.items():
        try:
            entries = json.loads(content, object_pairs_hook=tuple)
        except ValueError:
            continue
        for key, value in entries if isinstance(entries, tuple) else ():
            image_id = (
                key[2:-3] if key.startswith("('") and key.endswith("',)") else key
            )
            embedding = None
            if isinstance(value, list):
                embedding = [
                    number
                    for part in value
                    for number in (part if isinstance(part, list) else [part])
                ]
                embedding = [
                    None if number is None else float(np.float32(number))
                    for number in embedding
                ]
            is_usable = (
                embedding is not None
                and len(embedding) == 1000
                and None not in embedding
                and bool(np.isfinite(embedding).all())
            )
            records[path, image_id] = {
                "file_path": path,
                "image_id": image_id,
                "embedding": embedding,
                "usable": is_usable,
            }
    return list(records.values())


def load_files_by_kind(data_dir: str, kind: str) -> dict[str, str]:
    """Return a path-to-content mapping for files of the given kind, oldest first."""
    rows = sorted(
        load(data_dir, "data_files").to_pylist(),
        key=lambda row: (row["modified_at"], row["file_path"]),
    )
    return {row["file_path"]: row["content"] for row in rows if row["kind"] == kind}


def expected_cleaned_exports(data_dir: str) -> list[dict]:
    rows = [
        row
        for row in expected_records(
            load_files_by_kind(data_dir, "products_csv"), PRODUCT_HEADERS
        )
        if None not in row.values()
    ]
    for row in rows:
        row["price"] = float(
            pd.to_numeric(re.sub("[£,]", "", row["price"]), errors="coerce")
        )
        row["root_category"] = row["category"].split("/")[0].strip()
    return [row for row in rows if not np.isnan(row["price"])]


def make_files_df(spark, files: dict[str, str]):
    return create_local_df(
        spark,
        [(path, timestamp_at(0), content) for path, content in files.items()],
        "file_path string, modified_at timestamp, content string",
    )


@pytest.mark.parametrize(
    ("job", "kind", "headers", "name"),
    [
        (imports.products_csv_read, "products_csv", PRODUCT_HEADERS, "product"),
        (imports.images_csv_read, "images_csv", IMAGE_HEADERS, "image"),
    ],
)
def test_sample_exports_match_reference_parser(
    spark, medium_dir, out, whole_or_in_parts, job, kind, headers, name
):
    files = load_files_by_kind(medium_dir, kind)
    assert_same_rows(job(spark, medium_dir, out), expected_records(files, headers))
    rejected = index_by_key(
        read_output(spark, f"{out}/rejected_{name}_files"), "file_path"
    )
    assert set(rejected) == {
        path for path, content in files.items() if parse_csv_reference(content) is None
    }
    assert {row["reason"] for row in rejected.values()} == {
        "unclosed_quote",
        "record_longer_than_header",
    }


@pytest.fixture(params=["whole", "in_parts"])
def whole_or_in_parts(request, monkeypatch):
    if request.param == "in_parts":
        monkeypatch.setattr(csv_exports, "LARGE_FILE_BYTES", 8)
        monkeypatch.setattr(csv_exports, "RECORDS_PER_PART", 2)


def test_fuzzed_quotes_and_line_breaks_match_reference_parser(spark, whole_or_in_parts):
    rng = random.Random(1)
    headers = [
        "id,product_id\n",
        '\n"product_id"\r,x,"id"\r\n',
        "id\n",
        "id,id,product_id,\n",
        "",
    ]
    fragments = [
        '"',
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "a",
        "NA",
        " ",
        "\\",
        "é\U0001f600",
        "\u2028",
    ]
    files = {
        str(i): rng.choice(headers)
        + "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        for i in range(3000)
    }
    records_df, rejected_df = read_image_exports(make_files_df(spark, files))
    assert_same_rows(
        records_df.drop("modified_at"), expected_records(files, IMAGE_HEADERS)
    )
    assert set(index_by_key(rejected_df, "file_path")) == {
        path for path, content in files.items() if parse_csv_reference(content) is None
    }


def test_very_long_fields_and_files(spark):
    long_text = 'a,"\n' * 200_000
    files = {
        "field": 'id\n"{}"'.format(long_text.replace('"', '""')),
        "file": "id,product_id\n" + '"a",b\n' * 100_000,
    }
    records_df = read_image_exports(make_files_df(spark, files).repartition(2)).records
    assert tuples(records_df.groupBy("image_id").count()) == [
        ("a", 100_000),
        (long_text, 1),
    ]


def test_training_csv_read_and_dense_label_encoding(
    spark, medium_dir, out, whole_or_in_parts
):
    rows = expected_records(
        dict(sorted(load_files_by_kind(medium_dir, "training_csv").items())),
        {"image_id": "Image", "label": "labels"},
    )
    rejected_paths = {
        row["file_path"]
        for row in rows
        if not re.fullmatch(r"[+-]?\d+(\.0)?", (row["label"] or "").strip())
    }
    rows = [
        {**row, "label": int(float(row["label"]))}
        for row in rows
        if row["file_path"] not in rejected_paths
    ]
    assert_same_rows(imports.training_csv_read(spark, medium_dir, out), rows)
    assert rejected_paths == set(
        index_by_key(
            read_output(spark, f"{out}/rejected_training_files").where(
                "reason = 'bad_label'"
            ),
            "file_path",
        )
    )

    distinct_labels = list(dict.fromkeys(row["label"] for row in rows))
    assert_same_rows(
        imports.labels_reencode(spark, medium_dir, out),
        [{**row, "dense_label": distinct_labels.index(row["label"])} for row in rows],
    )
    assert tuples(read_output(spark, f"{out}/dense_decoder")) == list(
        enumerate(distinct_labels)
    )


def test_training_csv_read_from_folder_by_column_position(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.csv").write_text(
        "\ufeffname,class\nx, 3.0\n,4\n", encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text("name,class\ny,1\nz\n")
    records_df = imports.training_csv_read(
        spark, "", folder=str(tmp_path), by_position=True
    )
    assert tuples(records_df, "record_no", "image_id", "label") == [
        (0, "x", 3),
        (1, None, 4),
    ]
    assert imports.training_csv_read(spark, "", folder=str(tmp_path)).isEmpty()


def test_sample_embeddings_are_imported_and_upserted(spark, medium_dir):
    incoming_rows = expected_embeddings(
        load_files_by_kind(medium_dir, "embeddings_json")
    )
    assert_same_rows(imports.embeddings_json_import(spark, medium_dir), incoming_rows)

    index = {
        row["image_id"]: {
            "image_id": row["image_id"],
            "action": "kept",
            "source_file": None,
            "embedding": row["embedding"],
        }
        for row in run_sql(medium_dir, VECTOR_INDEX_SQL)
    }
    merged = dict(index)
    for row in incoming_rows:
        if row["usable"]:
            action = "updated" if row["image_id"] in index else "inserted"
            merged[row["image_id"]] = {
                "image_id": row["image_id"],
                "action": action,
                "source_file": row["file_path"],
                "embedding": row["embedding"],
            }
    assert_same_rows(
        imports.vector_index_upsert(spark, medium_dir), list(merged.values())
    )


def test_folder_import_reads_hidden_files_and_rejects_empty_files(spark, tmp_path, out):
    folder = tmp_path / "in"
    (folder / "_old").mkdir(parents=True)
    for name in (
        "plain.json",
        "_under.json",
        "_old/.dot.json",
        "_x=1.json",
        ".plain.json.crc.json",
    ):
        (folder / name).write_text('{"a": [1]}')
    for name in ("empty.json", "_SUCCESS"):
        (folder / name).touch()
    imported_paths = tuples(
        imports.embeddings_json_import(spark, "", out, str(folder)), "file_path"
    )
    assert imported_paths == sorted(
        (f"file:{path}",)
        for path in folder.rglob("*.json")
        if path.name != "empty.json"
    )
    rejected_df = read_output(spark, f"{out}/rejected_embedding_files")
    assert tuples(rejected_df, "file_path") == [(f"file:{folder}/empty.json",)]
    assert (
        imports.embeddings_json_import(
            spark, "", out, str(folder / "_under.json")
        ).count()
        == 1
    )


def test_index_upsert_is_independent_of_arrival_order(spark, tmp_path):
    def upsert_file(out_subdir, file_name, hour, **vectors):
        content = json.dumps(
            {image_id: vector(value) for image_id, value in vectors.items()}
        )
        existing_rows = [(0, "a", vector(0.0)), (1, "z", vector(0.0))]
        data_dir = write_tables(
            tmp_path / file_name,
            image_embeddings=existing_rows,
            data_files=[(file_name, "embeddings_json", timestamp_at(hour), content)],
        )
        merged_df = imports.vector_index_upsert(
            spark, data_dir, str(tmp_path / out_subdir)
        )
        return {
            image_id: row["embedding"][0]
            for image_id, row in index_by_key(merged_df, "image_id").items()
        }

    upsert_file("one", "old", 1, a=1.0, b=1.0, c=1.0)
    upsert_file("two", "new", 2, a=2.0, b=2.0, c=float("nan"))
    expected = {"a": 2.0, "b": 2.0, "c": 1.0, "z": 0.0}
    assert upsert_file("one", "new", 2, a=2.0, b=2.0, c=float("nan")) == expected
    assert upsert_file("two", "old", 1, a=1.0, b=1.0, c=1.0) == expected


def test_sample_exports_are_labelled_and_upserted(spark, medium_dir):
    labels = {
        row["root_category"]: row["label"]
        for row in run_sql(medium_dir, CATEGORY_LABELS_SQL)
    }
    changes = expected_cleaned_exports(medium_dir)
    labelled = [
        {
            "file_path": row["file_path"],
            "record_no": row["record_no"],
            "product_id": row["id"],
            "root_category": row["root_category"],
            "label": labels.get(row["root_category"]),
        }
        for row in changes
    ]
    assert_same_rows(imports.labels_assign_exports(spark, medium_dir), labelled)

    def make_listing(product_id, action, row):
        values = {
            name: row[name]
            for name in (
                "product_name",
                "category",
                "product_description",
                "price",
                "location",
            )
        }
        return {
            "product_id": product_id,
            "action": action,
            **values,
            "label": labels.setdefault(row["root_category"], len(labels)),
        }

    existing = {
        row["product_id"]: make_listing(row["product_id"], "kept", row)
        for row in run_sql(medium_dir, LABELLED_LISTINGS_SQL)
    }
    upserted = {
        row["id"]: make_listing(
            row["id"], "updated" if row["id"] in existing else "inserted", row
        )
        for row in changes
    }
    assert_same_rows(
        imports.catalogue_upsert(spark, medium_dir),
        list({**existing, **upserted}.values()),
    )


def test_catalogue_upsert_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, out, monkeypatch
):
    export = (
        HEADER
        + "b,n,Passing,d,1,l\nb,n,New / x,d,£2,l\nc,n,Old,d,3,l\na,n,Never,d,POA,l\n"
    )
    data_dir = write_tables(
        tmp_path / "data",
        products=[
            (1, "a", "n", "Old", "d", "9", "l"),
            (2, "b", "n", "Old", "d", "9", "l"),
        ],
        data_files=[
            ("good.csv", "products_csv", timestamp_at(0), export),
            ("cut.csv", "products_csv", timestamp_at(1), HEADER + '"a'),
        ],
    )

    def interrupt_upsert(table, df):
        assert tuples(table.read(), "product_id", "price") == [("a", 9), ("b", 9)]
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupt_upsert)
        imports.catalogue_upsert(spark, data_dir, out)
    for _ in range(2):
        merged = tuples(
            imports.catalogue_upsert(spark, data_dir, out),
            "product_id",
            "action",
            "price",
            "label",
        )
        assert merged == [
            ("a", "kept", 9, 0),
            ("b", "updated", 2, 2),
            ("c", "inserted", 3, 0),
        ]
    assert tuples(read_output(spark, f"{out}/catalogue_decoder")) == [
        (0, "Old"),
        (1, "Passing"),
        (2, "New"),
    ]
    assert tuples(
        read_output(spark, f"{out}/rejected_product_records"), "id", "reason"
    ) == [("a", "bad_price")]
    assert tuples(read_output(spark, f"{out}/rejected_product_files")) == [
        ("cut.csv", "unclosed_quote")
    ]
