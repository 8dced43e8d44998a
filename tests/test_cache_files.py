"""Test that cache files in a folder are read in splits and parsed like the json module does."""

import json
import os
import random
from decimal import Decimal

from earnmark.operators.profits import latest_cache_entries
from earnmark.sources.cache_files import FolderFiles, PayloadFiles
from tests.helpers import configured, plain

# Synthetic file contents, many of which are deliberately malformed.
EDGE_CASES = [
    *(
        "{}",
        " { } \n",
        "{,}",
        '{"a":1},',
        '{"a":1,}',
        ',{"a":1}',
        '{"a":1},{"b":2}',
        '"a":1',
    ),
    *(
        '{"a":1}}',
        '{{"a":1}',
        '{"a":1,{"b":2}',
        '{"a":1},"b":2}',
        "[1,2]",
        '[{"a":1}]',
        "7",
        ",",
    ),
    *(
        '{"a":{"b":1}',
        '{"a":{"b":1}}',
        '{"a":[1,"b":2}',
        '{"a":1,"b":"x,"c":2,"d":"y,"e":3}',
    ),
    *(
        '{"a,b":"}","c":"\\\\","d\\",":[{"x":1,"y":[2,3]},"]"]}',
        '﻿{"a":1}',
        '{"a":1} x',
    ),
]


def split_size_conf(size):
    return {
        "spark.sql.files.maxPartitionBytes": str(size),
        "spark.sql.files.openCostInBytes": "1",
    }


def random_file(rng, file_index):
    keys = [
        f'"{file_index}{key}"' for key in ("a", "b", ",", '\\",', "{", "]", "\\\\", "é")
    ]
    values = [
        "1",
        "-2.5e1",
        '"NA"',
        "null",
        '"3"',
        '"x,y"',
        "[1,2]",
        '{"p":{"q":[1,"}"]},"r":2}',
    ]
    members = [
        f"{rng.choice(keys)}: {rng.choice(values)}" for _ in range(rng.randrange(6))
    ]
    body = "{" + ",\n".join(members) + "}"
    offset = rng.randrange(len(body) + 1)
    corrupted = (
        body[:offset]
        + rng.choice(["", *'{}[]",:\\'])
        + body[offset + rng.randrange(2) :]
    )
    return rng.choice([body, corrupted])


def is_json_object(body):
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    rng = random.Random(1)
    bodies = [*EDGE_CASES, *(random_file(rng, file_index) for file_index in range(400))]
    bodies_by_name = {
        f"{file_index:03d}.json": body for file_index, body in enumerate(bodies)
    }
    for name, body in bodies_by_name.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    whole_files = PayloadFiles(
        spark.createDataFrame(bodies_by_name.items(), "file_id string, body string")
    )

    with configured(spark, split_size_conf(4000)):
        files = FolderFiles(spark, str(tmp_path))
        malformed = plain(files.malformed(), "file_id")
        members = files.members()

    assert malformed == [
        (name,) for name, body in bodies_by_name.items() if not is_json_object(body)
    ]
    assert plain(members, "file_id", "member.*") == plain(
        whole_files.members(), "file_id", "member.*"
    )
    assert plain(latest_cache_entries(members)) == plain(
        latest_cache_entries(whole_files.members())
    )


def test_single_large_file_is_split_across_partitions(spark, tmp_path):
    members = ", ".join(f'"B{n * n % 1009}": {n}.25' for n in range(5000))
    for body in (
        "{" + members + "}",
        '{"odd, key": [1, 2], ' + members + "}",
        "{" + members,
    ):
        (tmp_path / "cache.json").write_text(body)
        with configured(spark, split_size_conf(8000)):
            files = FolderFiles(spark, str(tmp_path))
            assert files._pieces().rdd.getNumPartitions() >= 10
            actual = dict(
                latest_cache_entries(files.members()).drop("failed").dropna().collect()
            )
        parsed = json.loads(body, parse_float=Decimal) if is_json_object(body) else {}
        assert actual == {
            key: value for key, value in parsed.items() if key != "odd, key"
        }


def test_fingerprint_depends_on_content_and_order_not_split_size_or_mtime(
    spark, tmp_path
):
    def compute_fingerprint(members, split_bytes):
        (tmp_path / "cache.json").write_text("{" + ",".join(members) + "}")
        os.utime(tmp_path / "cache.json", (split_bytes, split_bytes))
        with configured(spark, split_size_conf(split_bytes)):
            return FolderFiles(spark, str(tmp_path)).fingerprint()

    members = [f'"B": {n}' for n in range(100)]
    swapped = [*members[:40], members[41], members[40], *members[42:]]
    assert (
        compute_fingerprint(members, 100)
        == compute_fingerprint(members, 9000)
        != compute_fingerprint(swapped, 9000)
    )
