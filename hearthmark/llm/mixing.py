"""Mix data sources by target weight using a low-discrepancy schedule.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Slot i of the mixture is assigned to the source whose cumulative weight interval contains
the i-th van der Corput point, and a source's r-th slot gets its r-th block. Any contiguous range of
slots therefore matches the target proportions to within a few blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    exists,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    lpad,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    struct,
    transform,
    when,
)

from hearthmark.llm.frames import let, deduplicate_by_id, with_running_total
from hearthmark.operators.joins import LookupTable
from hearthmark.operators.ranking import with_row_number
from hearthmark.sources.scratch import stage_as_parquet

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
# Bin size used to turn the range join between points and source intervals into an equi-join.
_CELL_POINTS = 4096


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, repeating ``cycle`` over the sources in code-point order, nulls last."""
    source_names = stage_as_parquet(docs.select("source").distinct())
    sources = with_row_number(
        source_names, [], [asc_nulls_last("source")], "place", start=0
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[(col("place") % len(cycle)).cast("int")].alias("weight")
    )


def van_der_corput(slot: Column, bits: int) -> Column:
    """Return the base-2 van der Corput point for a slot below ``2**bits``, scaled by ``2**bits``."""
    return conv(reverse(lpad(F.bin(slot), bits, "0")), 2, 10).cast("bigint")


@dataclass(frozen=True)
class Mixture:
    """A mixture of ``docs`` (doc_id, text, source) sampled according to ``weights`` (source, weight).

    The total budget is ``scale`` times the corpus word count. Each source is capped at ``max_epochs``
    epochs, and any shortfall is redistributed to the others by weight. Targets are met to the
    nearest word. The order depends only on ``seed``, so runs are reproducible.

    Texts are split on ASCII whitespace, and a null text has no words. Null is treated as a regular source.
    Sources without a positive weight are not sampled; if a source has several weights, the largest is used.
    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored.
    """

    docs: DataFrame
    weights: DataFrame
    scale: float = 1.5
    max_epochs: float = 2.0
    block_words: int = 2048
    seed: int = 42

    @cached_property
    def _texts(self) -> DataFrame:
        return deduplicate_by_id(self.docs, "text", "source")

    @cached_property
    def _sizes(self) -> DataFrame:
        word_count = coalesce(
            regexp_count("text", lit(f"[^{_ASCII_WHITESPACE}]+")), lit(0)
        ).cast("bigint")
        return stage_as_parquet(
            self._texts.select(
                "doc_id", struct("source").alias("origin"), word_count.alias("size")
            )
        )

    @cached_property
    def _sources(self) -> LookupTable:
        """Per-source document count, word count, weight, target and integer word quota."""
        weights = self.weights.groupBy(struct("source").alias("origin")).agg(
            F.max("weight").alias("weight")
        )
        sources = stage_as_parquet(
            self._sizes.groupBy("origin")
            .agg(count("*").alias("documents"), F.sum("size").alias("source_size"))
            .join(weights, "origin", "left")
            .withColumn("weight", expr("greatest(nanvl(double(weight), 0), 0)"))
            .withColumn("cap", col("source_size") * float(self.max_epochs))
        )
        target = least("cap", col("weight") * self._words_per_weight(sources))
        quota = least(F.round(target), floor("cap")).cast("bigint")
        num_blocks = expr(f"(quota + {self.block_words - 1}) DIV {self.block_words}")
        allocations = sources.withColumns(
            {"target": target, "quota": quota}
        ).withColumn("blocks", num_blocks)
        return LookupTable.of(allocations, blocks="coalesce(sum(blocks), 0)")

    def _words_per_weight(self, sources: DataFrame) -> float:
        """Compute words per unit weight by water-filling, iterating until no more sources hit their cap."""
        rate, prev_num_capped = 0.0, -1
        while True:
            is_capped = f"cap < weight * {rate}D"
            num_capped, remaining_words, uncapped_weight = sources.selectExpr(
                f"count_if({is_capped})",
                f"sum(source_size) * {float(self.scale)}D - sum(if({is_capped}, cap, 0))",
                f"sum(if({is_capped}, 0, weight))",
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                return rate
            rate = max(rate, remaining_words / uncapped_weight)
            prev_num_capped = num_capped

    def schedule(self) -> DataFrame:
        """Return (slot, origin, block) rows, where ``slot`` defines the order of the mixture.

        The first ``2**bits`` points form a uniform grid, so each source gets exactly its number of blocks.
        Points beyond the last source's interval are dropped, leaving gaps in the slot numbers.
        """
        sources = self._sources.table
        num_sources = lit(self._sources.row_count)
        intervals = with_running_total(
            sources.where("blocks > 0"), [], col("origin"), "blocks", num_sources, "low"
        )
        bins_expr = f"explode(sequence(low DIV {_CELL_POINTS}, (low + blocks - 1) DIV {_CELL_POINTS})) AS cell"
        bits = max(self._sources.figures["blocks"] - 1, 1).bit_length()
        slots = self.docs.sparkSession.range(2**bits).toDF("slot")
        points = slots.withColumn("point", van_der_corput(col("slot"), bits))
        assigned_slots = (
            LookupTable.of(
                stage_as_parquet(intervals).selectExpr(
                    "origin", "low", "blocks", bins_expr
                )
            )
            .join(
                points.withColumn("cell", expr(f"point DIV {_CELL_POINTS}")), ["cell"]
            )
            .where("point >= low AND point < low + blocks")
        )
        return with_row_number(
            assigned_slots.select("slot", "origin"),
            ["origin"],
            ["slot"],
            "block",
            start=0,
        )

    def pieces(self) -> DataFrame:
        """Return each slot's chunks: ``words`` words from document offset ``skipped``, placed at ``position``."""
        doc_epochs = (
            self._sources.join(self._sizes.where("size > 0"), ["origin"])
            .withColumn(
                "epoch",
                explode(sequence(lit(0), lit(max(math.ceil(self.max_epochs) - 1, 0)))),
            )
            .where("epoch * source_size < quota")
            .select(
                "origin", "epoch", "doc_id", "size", "documents", "source_size", "quota"
            )
        )
        shuffle_key = struct("doc_id", "epoch", lit(self.seed))
        doc_offsets = with_running_total(
            doc_epochs,
            ["origin", "epoch"],
            shuffle_key,
            "size",
            col("documents"),
            "before",
        )
        block_size = self.block_words
        chunks = (
            doc_offsets.selectExpr(
                "*",
                "epoch * source_size + before AS first",
                "least(first + size, quota) AS last",
            )
            .where("first < last")
            .selectExpr(
                "*",
                f"explode(sequence(first DIV {block_size}, (last - 1) DIV {block_size})) AS block",
            )
            .selectExpr("*", f"greatest(first, block * {block_size}) AS start")
        )
        return chunks.join(self.schedule(), ["origin", "block"]).selectExpr(
            "slot",
            f"start - block * {block_size} AS position",
            "origin.source",
            "doc_id",
            "epoch",
            "start - first AS skipped",
            f"least(last, (block + 1) * {block_size}) - start AS words",
            "size",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, source ``target`` and sampled word count ``taken``."""
        doc_usage = (
            self.pieces()
            .groupBy("doc_id")
            .agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
        )
        return (
            self._sources.join(self._sizes, ["origin"])
            .join(doc_usage, "doc_id", "left")
            .selectExpr(
                "doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "origin.source",
                "first_slot",
            )
        )

    def texts(self) -> DataFrame:
        """Return the chunks with their ``text``. Sort by ``slot`` and ``position`` to get the mixed stream."""
        chunks = self.pieces()
        fields = [
            name for name in chunks.columns if name not in ("doc_id", "source", "size")
        ]
        chunks_by_doc = LookupTable.of(
            chunks.groupBy("doc_id", "size").agg(
                collect_list(struct(*fields)).alias("pieces")
            )
        )

        def extract_chunks(words: Column) -> Column:
            def with_text(chunk: Column) -> Column:
                chunk_words = F.slice(
                    words, (chunk.skipped + 1).cast("int"), chunk.words.cast("int")
                )
                return chunk.withField(
                    "text", coalesce(array_join(chunk_words, ""), "text")
                )

            return transform("pieces", with_text)

        words = regexp_extract_all(
            "text",
            lit(
                f"[{_ASCII_WHITESPACE}]*+[^{_ASCII_WHITESPACE}]++[{_ASCII_WHITESPACE}]*+"
            ),
            0,
        )
        words_if_split = when(
            exists("pieces", lambda chunk: chunk.words < col("size")), words
        )
        return chunks_by_doc.join(self._texts, ["doc_id"]).select(
            "doc_id", "source", inline(let(words_if_split, extract_chunks))
        )
