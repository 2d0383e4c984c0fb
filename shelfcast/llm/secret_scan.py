"""Incremental secret scanning of all file versions, skipping content a rule has already scanned."""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    flatten,
    from_json,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shelfcast.functions.text import quoted
from shelfcast.llm.spans import find_matches
from shelfcast.operators.lookup import Lookup
from shelfcast.sources.paths import StoragePath
from shelfcast.workspace import checkpoint_df

_ENTRY_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule:string, start:int, end:int>>"
_MAX_RULES_PER_PASS = 63


@dataclass(frozen=True)
class Rule:
    """A rule that flags matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of all the rule's fields, so that editing a rule triggers a full rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        def is_long_enough(match: Column) -> Column:
            value = match["value"]
            group_text = (
                regexp_extract(value, self.pattern, self.group) if self.group else value
            )
            return length(group_text) >= self.min_chars

        def build_finding(match: Column) -> Column:
            offset_cols = [match[name].alias(name) for name in ["start", "end"]]
            return struct(lit(self.version).alias("rule"), *offset_cols)

        return transform(
            F.filter(find_matches(text, self.pattern), is_long_enough), build_finding
        )


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


class SecretLedger:
    """An append-only Parquet dataset that records which rule versions have scanned which content.

    Content is addressed by its SHA-256. An entry holds the blob hash, the rule versions applied and
    the offsets of their findings, but never a secret. Entries are self-contained and duplicates are
    harmless, so interrupted or concurrent scans leave the ledger valid.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    def entries(self) -> DataFrame:
        if StoragePath(self.spark, self.path).exists():
            return self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.path)
        return (
            self.spark.range(0)
            .select(from_json(lit("{}"), _ENTRY_SCHEMA).alias("e"))
            .select("e.*")
        )

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Scan any ``text`` the ledger does not yet cover, and report on all rows of ``versions``.

        ``keys`` are the columns that identify a version, such as path and revision. Returns them for
        every row, including null and duplicate keys, with ``spans`` of ``(kind, start, end)`` sorted
        by start, then by ``rules`` order. Null text is treated as empty and has no spans.
        """
        text = coalesce("text", lit(""))
        content_df = versions.select(
            struct(*map(quoted, keys)).alias("key"), text.alias("text")
        )
        content_df = content_df.withColumns(
            {"blob": unhex(sha2("text", 256)), "row": xxhash64("key", "text")}
        )
        hashes_df = checkpoint_df(content_df.drop("text"))
        for offset in range(0, len(rules), _MAX_RULES_PER_PASS):
            self._record_unseen(
                content_df, hashes_df, rules[offset : offset + _MAX_RULES_PER_PASS]
            )

        spans_df = Lookup.computed(self._spans_by_blob(rules), ["blob"]).attach(
            hashes_df
        )
        report = col("key").withField("spans", coalesce("spans", array()))
        return spans_df.select(report.alias("report")).select("report.*")

    def _record_unseen(
        self, content_df: DataFrame, hashes_df: DataFrame, rules: Sequence[Rule]
    ) -> None:
        """Scan one row per blob with its pending rules (a bitmask) and append to the ledger."""
        rule_bits = {rule: lit(1 << i).cast("long") for i, rule in enumerate(rules)}
        scanned_mask = sum(
            when(array_contains("rules", rule.version), bit).otherwise(0)
            for rule, bit in rule_bits.items()
        )
        scanned_df = (
            self.entries().groupBy("blob").agg(bit_or(scanned_mask).alias("done"))
        )
        blobs_df = (
            hashes_df.groupBy("blob")
            .agg(F.min("row").alias("row"))
            .join(scanned_df, "blob", "left")
        )
        pending_mask = sum(rule_bits.values()) - coalesce("done", lit(0))
        pending_lookup = Lookup.computed(
            blobs_df.select("row", pending_mask.alias("due")).filter("due > 0"), ["row"]
        )
        if not pending_lookup.size_bytes:
            return

        is_pending = {
            rule: col("due").bitwiseAND(bit) > 0 for rule, bit in rule_bits.items()
        }
        applied_versions = [when(is_pending[rule], rule.version) for rule in rule_bits]
        findings = [
            when(is_pending[rule], rule.findings(col("text"))) for rule in rule_bits
        ]
        entries_df = pending_lookup.attach(content_df, "inner").select(
            "blob",
            array_compact(array(*applied_versions)).alias("rules"),
            flatten(array_compact(array(*findings))).alias("findings"),
        )
        entries_df.write.mode("append").parquet(self.path)

    def _spans_by_blob(self, rules: Sequence[Rule]) -> DataFrame:
        rule_versions = lit([rule.version for rule in rules])
        kinds = lit([r.kind for r in rules])
        findings_df = (
            self.entries()
            .select("blob", inline("findings"))
            .withColumn("rank", array_position(rule_versions, col("rule")))
            .filter("rank > 0")
        )
        spans = transform(
            sort_array(collect_set(struct("start", "rank", "end"))),
            lambda finding: struct(
                kinds[finding["rank"] - 1].alias("kind"),
                finding["start"].alias("start"),
                finding["end"].alias("end"),
            ),
        )
        return findings_df.groupBy("blob").agg(spans.alias("spans"))
