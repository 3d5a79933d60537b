"""Exact deduplication using a 128-bit hash and byte-for-byte verification, in native Spark expressions."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    lower,
    md5,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
)

from staymatch.llm.corpus import Corpus, Succession, stored
from staymatch.llm.groups import drop_singleton_groups, with_group_totals

_KEEP_AGGREGATES = {"smallest": "min(doc_id)", "largest": "max(doc_id)"}
# Target number of duplicates that one task compares with their group's canonical text.
_DUPLICATES_PER_TASK = 256


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A-Z in ``text``. Pure ASCII input uses Spark's much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


class ExactDeduplicator:
    """Groups documents with identical text and keeps one canonical document per group.

    ``keep`` selects the "smallest" or "largest" id as canonical. ``fold_case`` makes the comparison ignore ASCII
    case. Null and empty texts are duplicates of each other. See ``Corpus`` for invalid ids and duplicate rows.

    Documents are first grouped by hash alone, then compared with their group's canonical text. Hash collisions
    are regrouped by full text, so the groups are exact even with a weak ``content_hash``.
    """

    def __init__(
        self,
        docs: DataFrame,
        keep: str = "smallest",
        fold_case: bool = False,
        content_hash: Callable[[Column], Column] = lambda text: unhex(md5(text)),
    ):
        if keep not in _KEEP_AGGREGATES:
            raise ValueError(
                f"keep must be one of {sorted(_KEEP_AGGREGATES)}, not {keep!r}"
            )
        self._corpus = Corpus(docs)
        self._keeper = _KEEP_AGGREGATES[keep]
        self._normalized = (
            ascii_lower(col("text")) if fold_case else col("text")
        ).alias("text")

        def hash_texts(texts: DataFrame, digest: Column) -> DataFrame:
            normalized = texts.select("doc_id", self._normalized)
            return normalized.select(
                "doc_id", digest.alias("digest"), sha2("text", 256).alias("text_sha256")
            )

        comparable_hashes = hash_texts(
            self._corpus.comparable, content_hash(col("text"))
        )
        self._hashes = stored(
            comparable_hashes.unionByName(hash_texts(self._corpus.strays, lit(None)))
        )
        self._copies = (
            Succession(self._hashes).then(self._suspects).then(self._confirmed).rows
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

        ``text_sha256`` is computed on the normalized text.
        """
        duplicate_groups = drop_singleton_groups(self._copies, ["keep_id"], "doc_id")
        return self._hashes.join(duplicate_groups, "doc_id", "left").selectExpr(
            "doc_id",
            "coalesce(keep_id, doc_id) AS keep_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(keep_id = doc_id, true) AS kept",
            "text_sha256",
        )

    def deduplicated(self) -> DataFrame:
        """Return the full row of each group's canonical document."""
        return self._corpus.without(self._copies.where("doc_id != keep_id"))

    def _suspects(self, hashes: DataFrame) -> DataFrame:
        """Return candidate duplicates (documents sharing a hash) with their text and canonical id."""
        digests = hashes.where("digest IS NOT NULL").select("doc_id", "digest")
        candidates = drop_singleton_groups(
            digests, ["digest"], "doc_id", keep_id=self._keeper
        )
        members = candidates.selectExpr(
            "doc_id", "keep_id", f"ceil(group_size / {_DUPLICATES_PER_TASK}) AS parts"
        )
        return self._corpus.comparable.join(members, "doc_id").select(
            "doc_id", "keep_id", "parts", self._normalized
        )

    def _confirmed(self, candidates: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id)`` for each candidate, with the two texts verified to be equal."""
        canonical_docs = candidates.where("doc_id = keep_id").selectExpr(
            "keep_id", "text AS kept_text", "explode(sequence(0, parts - 1)) AS part"
        )
        salted = candidates.selectExpr(
            "doc_id", "keep_id", "text", "pmod(xxhash64(doc_id), parts) AS part"
        )
        compared = stored(
            salted.join(canonical_docs, ["keep_id", "part"]).selectExpr(
                "doc_id",
                "keep_id",
                "nullif(binary(text), binary(kept_text)) AS other_text",
            )
        )
        collisions = compared.where("other_text IS NOT NULL").drop("keep_id")
        regrouped = with_group_totals(
            collisions, ["other_text"], {"keep_id": self._keeper}, "doc_id"
        )
        return (
            compared.where("other_text IS NULL")
            .unionByName(regrouped)
            .drop("other_text")
        )
