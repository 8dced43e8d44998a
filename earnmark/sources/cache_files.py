"""Barcode-to-profit JSON cache files from earlier runs, read from table rows or a folder.

Both sources expose the ``members`` of their well-formed files as ``(file_id, place, member)``, list
the ``malformed`` files, and compute a content ``fingerprint`` that needs a scan but no parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earnmark.functions.profit_json import (
    JSON_WHITESPACE_PATTERN,
    JSON_STRING_PATTERN,
    parse_json_members,
)
from earnmark.operators.sequences import Sequences
from earnmark.operators.skew import lookup
from earnmark.runtime import locked_cached_property, empty_frame, stage, stage_as_table
from earnmark.sources.files import list_file_metadata, literal_glob

_FRAGMENT_SCHEMA = "file_id string, file_size bigint, place struct<split: bigint, row: bigint>, text string"
_OBJECT_START_PATTERN = rf"\A{JSON_WHITESPACE_PATTERN}\{{"
_OBJECT_END_PATTERN = rf"\}}{JSON_WHITESPACE_PATTERN}\z"
# Matches a fragment with no unterminated string, array or nested object.
_COMPLETE_MEMBER_PATTERN = (
    rf'{_OBJECT_START_PATTERN}?(?:{JSON_STRING_PATTERN}|[^"\[{{]++)*+\z'
)


def _checksum(df: DataFrame) -> str:
    return str(df.selectExpr("sum(CAST(xxhash64(*) AS decimal(28,0)))").first()[0] or 0)


@dataclass
class PayloadFiles:
    """Cache files stored as ``(file_id, body)`` rows of a table."""

    files: DataFrame

    def stamps(self) -> list:
        """Return no file metadata, since a table does not change once opened."""
        return []

    def fingerprint(self) -> str:
        return _checksum(self.files)

    def members(self) -> DataFrame:
        # An inner explode would make Spark parse each file twice more, just to skip the empty ones.
        members = F.posexplode_outer(parse_json_members("body")).alias(
            "place", "member"
        )
        return self.files.select("file_id", members).filter("place IS NOT NULL")

    def malformed(self) -> DataFrame:
        return self.files.filter(parse_json_members("body").isNull())


@dataclass
class FolderFiles:
    """The ``*.json`` files in a folder, ordered by name. A missing folder is treated as empty.

    Files are read as comma-delimited fragments, so even an ever-growing file is split across many
    tasks. Each member is parsed separately, and a file is valid only if its members form exactly
    one object. A task only needs enough memory for a single member, never a whole file.
    """

    spark: SparkSession
    folder: str

    def stamps(self) -> list:
        """Return file names, sizes and mtimes, which detect most changes without reading data."""
        return list_file_metadata(self.spark, self.folder, "*.json")

    def fingerprint(self) -> str:
        """Checksum the plain and position-weighted fragment hashes, independent of input splits."""
        hashed_df = self._pieces().selectExpr(
            *("file_id", "file_size", "place.split"),
            "CAST(place.row & (shiftleft(1L, 33) - 1) AS decimal(10,0)) AS row",
            "CAST(shiftright(xxhash64(text), 8) AS decimal(17,0)) AS hash",
        )
        agg_exprs = (
            "count(*) AS n",
            "min(row) AS first",
            "sum(hash) AS plain",
            "sum(hash * row) AS w",
        )
        splits_df = hashed_df.groupBy("file_id", "file_size", "split").agg(
            *map(F.expr, agg_exprs)
        )
        row_offset = F.sum("n").over(
            Window.partitionBy("file_id").orderBy("split")
        ) - F.col("n")
        weighted_sum = F.col("w") + (row_offset - F.col("first")) * F.col("plain")
        weighted_df = splits_df.withColumn("weighted", weighted_sum)
        return _checksum(
            weighted_df.groupBy("file_id", "file_size").sum("plain", "weighted")
        )

    def members(self) -> DataFrame:
        valid_files_df = self._verdicts.filter("is_sound").select("file_id")
        members_df = self._parsed.select(
            "file_id", "place", F.explode("members").alias("member")
        )
        return lookup(members_df, valid_files_df, "file_id", how="left_semi")

    def malformed(self) -> DataFrame:
        return self._verdicts.filter("NOT is_sound").drop("is_sound")

    def _pieces(self) -> DataFrame:
        if not self.stamps():
            return empty_frame(self.spark, _FRAGMENT_SCHEMA)
        reader = self.spark.read.options(lineSep=",", pathGlobFilter="*.json")
        split_start = F.col("_metadata.file_block_start")
        row_id = F.monotonically_increasing_id()
        return reader.text(literal_glob(self.folder)).select(
            F.col("_metadata.file_name").alias("file_id"),
            F.col("_metadata.file_size").alias("file_size"),
            F.struct(split_start.alias("split"), row_id.alias("row")).alias("place"),
            F.col("value").alias("text"),
        )

    @locked_cached_property
    def _parsed(self) -> DataFrame:
        """Each member parsed separately, flagged if it ``opens`` or ``closes`` its file."""
        fragments_df = stage(self._pieces())
        text = F.col("text")
        incomplete_df = fragments_df.filter(~text.rlike(_COMPLETE_MEMBER_PATTERN))
        files_to_merge_df = stage_as_table(incomplete_df.select("file_id").distinct())
        members_df = fragments_df.withColumn("closes", text.rlike(_OBJECT_END_PATTERN))
        if not files_to_merge_df.isEmpty():
            merged_df = _merge_fragments(
                lookup(fragments_df, files_to_merge_df, "file_id", how="left_semi")
            )
            members_df = lookup(
                members_df, files_to_merge_df, "file_id", how="left_anti"
            ).unionByName(merged_df)
        member_json = F.expr("concat(if(opens, '', '{'), text, if(closes, '', '}'))")
        parsed_df = members_df.withColumn(
            "opens", text.rlike(_OBJECT_START_PATTERN)
        ).withColumns(
            {"members": parse_json_members(member_json), "bytes": F.octet_length(text)}
        )
        return stage(parsed_df.drop("text"))

    @locked_cached_property
    def _verdicts(self) -> DataFrame:
        # The reader drops a trailing comma, so detect one by comparing against the file size.
        is_valid = F.expr("""
            bool_and(members IS NOT NULL AND (size(members) = 1 OR opens AND closes))
            AND count_if(opens) = 1 AND min_by(opens, place)
            AND count_if(closes) = 1 AND max_by(closes, place)
            AND sum(bytes + 1) = file_size + 1 AS is_sound
            """)
        return stage_as_table(
            self._parsed.groupBy("file_id", "file_size").agg(is_valid)
        )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble members that were split at a comma inside a string or a nested value."""
    text = F.regexp_replace("text", r"(?s)\\.", "")
    quote_count = F.regexp_count(text, F.lit('"'))
    in_string = F.col("quotes") % 2 == 1
    # Collapse each string literal to one quote character, keeping the text outside strings.
    prefixed_text = F.concat(F.when(in_string, '"').otherwise(""), text)
    masked_text = F.regexp_replace(prefixed_text, r'"[^"]*+(?:"|\z)', '"')
    depth_delta = F.regexp_count(masked_text, F.lit(r"[\[{]")) - F.regexp_count(
        masked_text, F.lit(r"[\]}]")
    )
    start_marker = F.when(~in_string & (F.col("depth") <= 1), F.col("place"))
    scanned_df = stage(
        Sequences.of(fragments_df, ["file_id"], ["place"])
        .look_back(sums={"quotes": quote_count})
        .look_back(sums={"depth": depth_delta})
        .look_back(latest={"start": start_marker})
        .rows
    )
    # A stray quote or bracket would merge the rest of the file into one member, so leave it split.
    has_stray_quote = masked_text.rlike(rf'"{JSON_WHITESPACE_PATTERN}[^:\]}}]')
    is_balanced = (
        (F.sum(depth_delta) == 0)
        & (F.sum(quote_count) % 2 == 0)
        & ~F.bool_or(has_stray_quote)
    )
    balance_df = scanned_df.groupBy("file_id").agg(is_balanced.alias("is_balanced"))
    member_start = F.when(
        F.col("is_balanced"), F.coalesce(start_marker, "start")
    ).otherwise(F.col("place"))
    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "text")))
    return (
        lookup(scanned_df, balance_df, "file_id")
        .groupBy("file_id", "file_size", member_start.alias("began"))
        .agg(
            F.array_join(sorted_fragments["text"], ",").alias("text"),
            (F.max_by(F.col("depth") + depth_delta, "place") == 0).alias("closes"),
        )
        .withColumnRenamed("began", "place")
    )
