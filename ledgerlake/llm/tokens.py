"""Token counts of whole texts under a SentencePiece vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 1_000_000
PIECE_CHARS = 100_000
SPACE = "▁"
# A single blank between two letters or digits: no vocabulary entry reaches across it.
SAFE = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")


def _pieces(text: str) -> list[str]:
    """A text cut near every ``PIECE_CHARS`` characters at blanks where encoding the parts alone
    gives the tokens of the whole. A text without such blanks stays whole."""
    out, at = [], 0
    while len(text) - at > PIECE_CHARS and (cut := SAFE.search(text, at + PIECE_CHARS)):
        out.append(text[at : cut.start()])
        at = cut.end()
    return [*out, text[at:]]


def _splits_at_blanks(model) -> bool:
    """Whether the vocabulary marks a word's start by a leading blank and has no entry that holds
    a blank after another character."""
    entries = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model.encode("a b", out_type=str)[0].startswith(SPACE) and all(SPACE not in x.lstrip(SPACE) for x in entries)


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens).

    Tokens are those of the SentencePiece model at ``model_path``, a file on the machine that
    submits the job, without begin or end tokens. Each text is encoded whole, or in parts that
    give the same tokens. A null or empty text has no tokens. Rows with equal ids each keep their
    own row; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.value)
        cut = _pieces if _splits_at_blanks(model) else lambda text: [text]

        def encoded(parts: list[tuple[int, str]], totals: list[int]) -> None:
            for (row, _), ids in zip(parts, model.encode([x for _, x in parts], num_threads=1)):
                totals[row] += len(ids)

        for batch in batches:
            totals = [0] * batch.num_rows
            waiting, size = [], 0
            for row, text in enumerate(batch.column(1)):
                for part in cut(text.as_py() or ""):
                    waiting.append((row, part))
                    size += len(part)
                    if size >= BATCH_BYTES:
                        encoded(waiting, totals)
                        waiting, size = [], 0
            encoded(waiting, totals)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select(F.col("doc_id").cast("long"), "text", n_bytes.alias("n_bytes")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
