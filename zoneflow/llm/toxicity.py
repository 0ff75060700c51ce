"""Toxicity by compression: is a word shorter after toxic text or after ordinary text?"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import bound_batches

#: Labelled texts of each kind that a model is trained on, at most; those with the smallest hashes.
SAMPLE = 4000
#: A toxic dictionary holds words of at least this share of toxic texts, this many times more frequent there.
LEAST_SHARE, LEAST_LIFT = 0.015, 20.0
ORDINARY_WORDS, TOXIC_BYTES = 1500, 16384
#: Each window follows this text, so that headers weigh on all alike.
_LEAD = b"text under test: "
_LEVEL = 12
_WORDS = re.compile(rb"[^\x00-\x26\x28-\x40\x5b-\x60\x7b-\x7f]+")


def windows(text: str) -> set[bytes]:
    """The distinct lower-case words of a text, each a window of its own."""
    return set(_WORDS.findall(text.lower().encode("utf-8", "replace")))


class _Lengths:
    """Compressed lengths of windows after one dictionary, above that of an empty window."""

    def __init__(self, words: bytes):
        content = b" ".join(w + b" " + w for w in words.split()) + b" " + _LEAD
        given = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            _LEVEL, source_size=64, dict_size=len(content), write_content_size=0, write_checksum=0, write_dict_id=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        given.precompute_compress(compression_params=settings)
        self._compress = zstandard.ZstdCompressor(dict_data=given, compression_params=settings).compress
        self._empty = len(self._compress(_LEAD))

    def __call__(self, window: bytes) -> int:
        return len(self._compress(_LEAD + window + b" " + window + b" ")) - self._empty


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the longest rest that counts as explained, and the distance that separates texts."""

    toxic: bytes
    ordinary: bytes
    rest: int = 3
    threshold: float = 3.0

    def distances(self, most_known: int = 300_000) -> Callable[[str], int]:
        """A function from a text to its largest distance, which remembers words."""
        after_toxic, after_ordinary, known = _Lengths(self.toxic), _Lengths(self.ordinary), {}

        def distance(text: str) -> int:
            found = windows(text)
            if len(known) > most_known:
                known.clear()
            for window in found:
                if window not in known:
                    rest = after_toxic(window)
                    known[window] = max(0, after_ordinary(window) - rest) if rest <= self.rest else 0
            return max((known[w] for w in found), default=0)

        return distance if self.toxic else lambda text: 0

    def score(self, distance: float) -> float:
        return 1 / (1 + math.exp(self.threshold - distance))


def _document_counts(texts: Iterable[str]) -> tuple[Counter, int]:
    counts, n = Counter(), 0
    for text in texts:
        counts.update(windows(text))
        n += 1
    return counts, max(1, n)


def _dictionaries(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    (bad, n_bad), (good, n_good) = _document_counts(toxic), _document_counts(ordinary)
    telling = [
        w for w, n in bad.items()
        if n >= max(3, LEAST_SHARE * n_bad) and n / n_bad > LEAST_LIFT * (good[w] + 0.5) / n_good
    ]
    telling.sort(key=lambda w: (bad[w], w))
    usual = sorted(good, key=lambda w: (good[w], w))[-ORDINARY_WORDS:]
    return ToxicityModel(b" ".join(telling)[-TOXIC_BYTES:], b" ".join(usual))


def train(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from all texts, and the threshold with fewest errors on texts that dictionaries had not seen."""
    distance = _dictionaries(toxic[::2], ordinary[::2]).distances()
    held = [(distance(t), True) for t in toxic[1::2]] + [(distance(t), False) for t in ordinary[1::2]]
    steps = range(max((d for d, _ in held), default=0) + 2)
    errors = [sum((d > s) != is_toxic for d, is_toxic in held) for s in steps]
    best = [s for s in steps if errors[s] == min(errors)] if held else [3]
    return replace(_dictionaries(toxic, ordinary), threshold=best[len(best) // 2] + 0.5)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels no model sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from at most SAMPLE toxic and SAMPLE ordinary documents that are not held out."""
    labelled = labels.where(~held_out()).select("doc_id", "toxic")
    few = [labelled.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for kind in (1, 0)]
    texts = docs.select("doc_id", "text").where("length(text) > 0").join(F.broadcast(few[0].union(few[1])), "doc_id")
    chosen: dict[int, dict[str, None]] = {1: {}, 0: {}}
    for row in sorted(texts.select("toxic", "text").collect()):
        chosen[row["toxic"]][row["text"]] = None
    chosen = {kind: list(found) for kind, found in chosen.items()}
    return train(chosen[1], chosen[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score for each document, from 0 to 1; at 0.5 and above a text counts as toxic.

    The score depends on the text alone. Null and empty texts have the lowest score.
    """
    bound_batches(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = model.distances()
        for batch in batches:
            scores = [model.score(distance(t)) if t else model.score(0) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that do not count as toxic, all columns unchanged."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distance = model.distances()
        for batch in batches:
            yield batch.filter(pa.array([not t or model.score(distance(t)) < 0.5 for t in batch.column("text").to_pylist()], pa.bool_()))

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(clean, docs.schema)
