"""Detect credentials across file versions, scanning each distinct blob once. Uses only built-in Spark functions."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from holdfast.limits import max_broadcast_rows
from holdfast.llm.expressions import let, text_or_empty, unique_column_name
from holdfast.operators.skew import lookup_join
from holdfast.sources import files
from holdfast.sources.workspace import Workspace, create_local_df


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule based on a Java regex.

    Reports the leftmost, non-overlapping matches whose capture ``group`` has at least ``min_length`` characters.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule definition, so changing the rule automatically triggers a rescan."""
        definition = f"{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# PEM private keys, JSON web tokens, passwords in URLs, and HTTP bearer tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]*+-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
    SecretRule("bearer", r"Bearer\x20+[A-Za-z0-9._~+/-]{20,}=*"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_BLOCK_CHARS = 256
_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ENTRY_SCHEMA = "blob binary, versions array<string>, spans array<struct<version: string, start: long, end: long>>"


class BlobScanCache:
    """A Parquet-backed cache of the rule versions applied to each blob and the spans they matched.

    It stores SHA-256 content hashes and offsets, never secrets. Entries are append-only and self-contained, so a
    failed or concurrent scan may repeat work but cannot lose or duplicate findings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        self._spark = spark
        self._path = path
        self._rules = tuple(dict.fromkeys(rules))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``findings`` on every row: ``kind``, ``start`` and ``end`` of each secret in its ``text``.

        Offsets are 0-based code points with an exclusive end. Findings are sorted by start, then by rule. Any other
        columns, such as a path or revision, are passed through. Null text is treated as empty, text without secrets
        gets an empty array, and rows with identical text (including duplicate rows) get the same findings.
        """
        self.record(docs)
        blob_col = unique_column_name(docs, "_blob")
        findings_col = unique_column_name(docs, "_found")
        hashed = docs.withColumn(blob_col, _content_hash(text_or_empty()))
        joined = lookup_join(
            hashed,
            self._findings().toDF(blob_col, findings_col),
            [blob_col],
            _row_hash(docs),
        )
        return joined.withColumn(
            "findings", coalesce(findings_col, array().cast(_FINDINGS_TYPE))
        ).drop(blob_col, findings_col)

    def record(self, docs: DataFrame) -> int:
        """Scan uncached (blob, rule version) pairs, cache the results, and return the number of blobs scanned."""
        text = text_or_empty()
        contents = docs.select(
            _content_hash(text).alias("blob"),
            _row_hash(docs).alias("tag"),
            text.alias("text"),
        )
        with Workspace(self._spark) as workspace:
            pending = workspace.store(self._pending(contents), "pending")
            n_pending = pending.count()
            if n_pending:
                unscanned = self._one_text_each(contents, pending, n_pending)
                spans = workspace.store(_locate(unscanned, self._rules), "found")
                entries = pending.join(spans, "blob", "left").select(
                    "blob", "versions", "spans"
                )
                entries.write.mode("append").parquet(self._path)
        return n_pending

    def entries(self) -> DataFrame:
        """Return the cache entries: ``blob``, the rule ``versions`` one scan applied, and ``spans`` (null if none)."""
        if not files.exists(self._spark, self._path):
            return create_local_df(self._spark, [], _ENTRY_SCHEMA)
        return self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._path)

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])

    def _pending(self, contents: DataFrame) -> DataFrame:
        """Return the blobs that need scanning, with their missing rule versions and the ``tag`` of one source row."""
        blobs = contents.groupBy("blob").agg(F.min("tag").alias("tag"))
        cached = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("versions")).alias("seen"))
        )
        missing_versions = coalesce(
            array_except(self._versions(), "seen"), self._versions()
        )
        pending = blobs.join(cached, "blob", "left").select(
            "blob", "tag", missing_versions.alias("versions")
        )
        return pending.where(size("versions") > 0)

    def _one_text_each(
        self, contents: DataFrame, pending: DataFrame, n_pending: int
    ) -> DataFrame:
        """Join each pending blob to its text.

        ``tag`` salts the join key to avoid skew and selects one source row per blob, plus any duplicates of that row.
        A full scan shuffles the texts once; a small incremental scan broadcasts ``pending`` to avoid the shuffle.
        """
        should_broadcast = n_pending <= min(
            self.entries().count() / 2, max_broadcast_rows(self._spark)
        )
        return contents.join(
            pending.hint("broadcast" if should_broadcast else "shuffle_hash"),
            ["blob", "tag"],
        )

    def _findings(self) -> DataFrame:
        """Return each blob's findings for the current rule versions, omitting blobs with none."""
        spans = self.entries().select("blob", inline("spans"))
        current = spans.withColumn(
            "rule", array_position(self._versions(), col("version"))
        ).where("rule > 0")
        kinds = lit([rule.kind for rule in self._rules])
        sorted_spans = sort_array(collect_set(struct("start", "rule", "end")))
        findings = transform(
            sorted_spans,
            lambda span: struct(kinds[span["rule"] - 1], span["start"], span["end"]),
        )
        return current.groupBy("blob").agg(
            findings.cast(_FINDINGS_TYPE).alias("findings")
        )


def redact(text: Column, findings: Column, mask: str = "[REDACTED]") -> Column:
    """Replace each finding in the text with ``mask``, merging overlapping or adjacent findings.

    The cost scales with the text length plus the number of findings, not with their product.
    """

    def join_segments(blocks: Column, bounds: Column) -> Column:
        # With starts and ends sorted independently, each unredacted segment runs from end n to start n + 1.
        def extract_segment(span: Column, i: Column) -> Column:
            length = greatest(span["until"] - span["since"], lit(0))
            is_first_or_last = (i == 0) | (i == size(bounds) - 1)
            return when(
                (length > 0) | is_first_or_last,
                _substring(blocks, span["since"], length),
            )

        return array_join(transform(bounds, extract_segment), mask)

    gap_starts = array_prepend(sort_array(findings["end"].cast("array<int>")), 0)
    gap_ends = array_append(
        sort_array(findings["start"].cast("array<int>")), F.length(text)
    )
    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    parts = struct(
        blocks.alias("blocks"),
        arrays_zip(gap_starts.alias("since"), gap_ends.alias("until")).alias("borders"),
    )
    masked = let(
        parts, lambda fields: join_segments(fields["blocks"], fields["borders"])
    )
    return when(size(findings) > 0, masked).otherwise(text)


def _substring(blocks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from only the blocks it overlaps, as Spark scans from the start to find an offset."""
    first_block = (start / _BLOCK_CHARS).cast("int")
    offset = start % _BLOCK_CHARS
    span_blocks = F.slice(
        blocks, first_block + 1, ((offset + length) / _BLOCK_CHARS).cast("int") + 1
    )
    return substring(array_join(span_blocks, ""), offset + 1, length)


def _content_hash(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _row_hash(docs: DataFrame) -> Column:
    """Hash all hashable columns except ``text`` to distinguish rows with the same content."""
    hash_cols = [
        name
        for name, dtype in docs.dtypes
        if name != "text" and "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(
        lit(0), *(col("`" + name.replace("`", "``") + "`") for name in hash_cols)
    )


def _locate(unscanned: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the spans of each blob with matches. End offsets are the cumulative sum of gap and match lengths."""
    per_rule = (
        when(array_contains("versions", rule.version), _find_matches(col("text"), rule))
        for rule in rules
    )
    matches = unscanned.select(
        "blob", inline(flatten(array_compact(array(*per_rule))))
    ).distinct()
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("blob", "version").orderBy("number")
    )
    spans = (
        matches.withColumn("end", end)
        .where("is_long_enough")
        .withColumn("start", col("end") - col("length"))
    )
    return spans.groupBy("blob").agg(
        collect_list(struct("version", "start", "end")).alias("spans")
    )


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return the rule's matches in order, each with its length and the preceding gap's, or null if there are none."""

    def to_match_struct(parts: Column, match_idx: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            match_idx.alias("number"),
            F.length(parts["gap"]).alias("gap"),
            F.length(parts["match"]).alias("length"),
            (F.length(parts["value"]) >= rule.min_length).alias("is_long_enough"),
        )

    def build_matches(captures: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(captures))
        matches = (
            regexp_extract_all(text, lit(rule.pattern), 0) if rule.group else captures
        )
        parts = arrays_zip(gaps, matches, captures).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return when(size(captures) > 0, transform(parts, to_match_struct))

    return let(regexp_extract_all(text, lit(rule.pattern), rule.group), build_matches)
