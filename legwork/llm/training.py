"""Bounded training samples and the holdout split for classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legwork.llm.corpus import sanitize_text
from legwork.llm.staging import create_local_table, staging

MAX_LABELS = 256


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag the rows held out from training: a deterministic 20% of ids, plus null ids."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(True))


@dataclass(frozen=True)
class TrainingSampler:
    """Sampler of distinct labelled texts, capped at `max_rows` rows and `max_bytes` in total.

    Classes are balanced as far as their row counts allow. Texts are never truncated.
    """

    max_rows: int = 3000
    max_bytes: int = 12 * 2**20
    seed: int = 0

    def ticket(self) -> Column:
        """Return a fingerprint (seeded hash and byte size) to sample on in place of the text."""
        text_hash = F.xxhash64(F.lit(self.seed), sanitize_text()).alias("lot")
        return F.struct(
            text_hash, F.octet_length(sanitize_text()).alias("bytes")
        ).alias("ticket")

    def draw(
        self, documents: DataFrame, fingerprints: DataFrame
    ) -> tuple[pa.Array, list]:
        """Sample the (`ticket`, `label`) rows of `fingerprints` and return the texts and labels."""
        spark = documents.sparkSession
        with staging(spark, "sample") as stage:
            labelled = stage(
                fingerprints.where("label IS NOT NULL")
                .select("label", "ticket.*")
                .distinct()
            )
            label_counts = (
                labelled.groupBy("label").count().limit(MAX_LABELS + 1).collect()
            )
            if len(label_counts) > MAX_LABELS:
                raise ValueError(
                    f"A classifier takes at most {MAX_LABELS} different labels"
                )
            if not label_counts:
                return pa.array([], pa.string()), []
            count_by_label = F.create_map(
                *(F.lit(value) for row in label_counts for value in row)
            )
            approx_rank = F.abs(F.col("lot") / 2.0**63) * count_by_label[F.col("label")]
            candidates = (
                labelled.orderBy(approx_rank, "lot", "label")
                .limit(self.max_rows)
                .collect()
            )

        selected, remaining_bytes = [], self.max_bytes
        for label, text_hash, size in candidates:
            if size <= remaining_bytes:
                selected.append((text_hash, label))
                remaining_bytes -= size

        selected_hashes = create_local_table(
            spark, [(text_hash,) for text_hash, _ in selected], "lot long"
        )
        texts = documents.select(self.ticket()["lot"].alias("lot"), sanitize_text())
        text_by_hash = dict(
            texts.join(F.broadcast(selected_hashes), "lot", "left_semi")
            .distinct()
            .collect()
        )
        sampled_texts = pa.array(
            [text_by_hash[text_hash] for text_hash, _ in selected], pa.string()
        )
        return sampled_texts, [label for _, label in selected]
