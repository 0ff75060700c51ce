"""Near duplicates: a similarity join of documents' word shingles, heavy sets apart from light ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.components import components, fewest_links, spanning_links
from zoneflow.llm.passages import pack_heads, unpack_heads
from zoneflow.llm.similar_sets import PIECES, keys, similar
from zoneflow.llm.tables import WorkFolder, bound_batches, with_groups
from zoneflow.llm.words import mix, sequence_hashes, word_hashes

#: A shingle in more than this share of a batch's documents is common. There are at most as many
#: common shingles as an average document has, divided by this share.
COMMON_SHARE = 0.001
#: Text and documents compared with each other in one task.
TILE_BYTES, TILE_DOCUMENTS = 4 << 20, 1000
#: Packed keys in one group, and bytes of keys for each byte of text.
GROUP_BYTES, KEY_SHARE = 24 << 20, 1.0


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct n-word shingles as ascending hashes, letters A to Z as a to z.

    A text of fewer words has its whole word sequence as one shingle; without words it has none.
    """
    words, edges = word_hashes(texts, lower=True)
    shingles, found = sequence_hashes(words, n), []
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if high - low >= n:
            found.append(np.unique(shingles[low : high - n + 1]))
        else:
            found.append(sequence_hashes(words[low:high], high - low) + np.uint64(high - low) if high > low else words[:0])
    return found


def _column(table: pa.Table | pa.RecordBatch, name: str) -> pa.Array:
    column = table.column(name)
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def set_sizes(docs: DataFrame, n: int) -> DataFrame:
    """For each document: doc_id, n_shingles, set_id, equal for equal sets, and the text's size in bytes."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), n)
            ids = [s.sum(dtype=np.uint64).tobytes() + mix(s).sum(dtype=np.uint64).tobytes() for s in sets]
            size = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.binary()), size],
                ["doc_id", "n_shingles", "set_id", "size"],
            )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, n_shingles long, set_id binary, size long")


def common_shingles(docs: DataFrame, n: int) -> np.ndarray:
    """Ascending hashes of shingles that occur in many documents; they only steer the search."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column("text"), n)]), return_counts=True)
            often = times >= max(2, len(batch) * COMMON_SHARE)
            yield pa.record_batch([found[often].view(np.int64), times[often]], ["shingle", "times"])

    counted = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    least = max(2.0, docs.count() * COMMON_SHARE)
    rows = counted.where(F.col("times") >= least).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(np.int64).view(np.uint64))


def candidate_links(docs: DataFrame, n: int, threshold: Fraction, spare: int = 0) -> DataFrame:
    """Links (a, b) that join all documents whose sets share a key; see ``keys`` for spare.

    A batch sends each distinct key once with its first document, so a text with very many
    copies is sent once by each batch.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = int(total * KEY_SHARE / GROUP_BYTES).bit_length()
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, n))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("doc_id").is_valid())
            listed = [keys(s, threshold, common.value, spare) for s in shingle_sets(batch.column("text"), n)]
            found = np.concatenate([np.empty(0, np.uint64), *listed])
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in listed])
            order = np.argsort(found, kind="stable")
            found, ids = found[order], ids[order]
            first = np.ones(len(found), bool)
            first[1:] = found[1:] != found[:-1]
            leaders = ids[first][np.cumsum(first) - 1]
            links = np.stack(fewest_links(ids[ids != leaders], leaders[ids != leaders]), 1)
            found, ids = found[first], ids[first]
            cuts = np.searchsorted(found, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(1, np.uint64))
            for group, (low, high) in enumerate(zip(cuts, [*cuts[1:], len(found)], strict=True)):
                own = links if group == len(cuts) - 1 else links[:0]
                if high > low or len(own):
                    packed = pack_heads(found[low:high]) if high > low else b""
                    yield pa.record_batch(
                        [[group], pa.array([packed], pa.binary()), pa.array([_pack_ids(ids[low:high])], pa.binary()), pa.array([own.tobytes()], pa.binary())],
                        ["group", "keys", "ids", "links"],
                    )

    def meet(group: pa.Table) -> pa.Table:
        rows = [(unpack_heads(k), _unpack_ids(i)) for k, i in zip(group["keys"].to_pylist(), group["ids"].to_pylist(), strict=True) if k]
        links = [np.frombuffer(x, np.int64).reshape(-1, 2) for x in group["links"].to_pylist()]
        if rows:
            found, ids = np.concatenate([k for k, _ in rows]), np.concatenate([i for _, i in rows])
            order = np.argsort(found, kind="stable")
            found, ids = found[order], ids[order]
            same = found[1:] == found[:-1]
            links.append(np.stack([ids[1:][same], ids[:-1][same]], 1))
        both = np.concatenate(links)
        return pa.table(dict(zip(("a", "b"), fewest_links(both[:, 0], both[:, 1]), strict=True)))

    sent = docs.select("doc_id", "text").mapInArrow(send, "group long, keys binary, ids binary, links binary")
    return sent.groupBy("group").applyInArrow(meet, "a long, b long")


def _pack_ids(ids: np.ndarray) -> bytes:
    """Distinct ids once, and for each entry its place among them."""
    distinct, places = np.unique(ids, return_inverse=True)
    return len(distinct).to_bytes(8, "little") + distinct.tobytes() + places.astype("<u2" if len(distinct) <= 1 << 16 else "<u4").tobytes()


def _unpack_ids(data: bytes) -> np.ndarray:
    count = int.from_bytes(data[:8], "little")
    return np.frombuffer(data, np.int64, count, 8)[np.frombuffer(data, "<u2" if count <= 1 << 16 else "<u4", offset=8 + 8 * count)]


def _compare(n: int, threshold: Fraction) -> Callable[[pa.Table], pa.Table]:
    def compare(group: pa.Table) -> pa.Table:
        tiles, ids = group["tile"].to_numpy(), group["doc_id"].to_numpy()
        sets = shingle_sets(_column(group, "text"), n)
        left = np.flatnonzero(tiles == group["first"][0].as_py())
        right = np.flatnonzero(tiles == group["second"][0].as_py())
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        linked = similar([sets[i] for i in left], [sets[i] for i in right], threshold)
        a, b = spanning_links(linked, ids[left], ids[right])
        return pa.table({"a": a, "b": b})

    return compare


def _tiles() -> Column:
    """How many tiles the grouped documents (size: bytes of text) fill."""
    return F.ceil(F.greatest(F.sum("size") / TILE_BYTES, F.count("*") / TILE_DOCUMENTS)).cast("int").alias("tiles")


def _divide(docs: DataFrame, members: DataFrame, work: WorkFolder, n: int, threshold: Fraction) -> DataFrame:
    """Divide families (doc_id, component, size) of more than one tile as far as stronger keys allow.

    Passages that many texts share join unlike documents in chains, and the more texts
    there are, the longer these grow. All similar documents share a stronger key too.
    """
    texts = docs.select("doc_id", "text")
    for spare in range(1, len(PIECES)):
        large = work.keep(members.groupBy("component").agg(_tiles()).where("tiles > 1").select("component"))
        if large.isEmpty():
            break
        within = work.keep(members.join(large, "component", "left_semi").select("doc_id", "size"))
        texts = work.keep(texts.join(within.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"))
        divided = components(candidate_links(texts, n, threshold, spare), work).withColumnRenamed("node", "doc_id").join(within, "doc_id")
        members = work.keep(members.join(large, "component", "left_anti").unionByName(divided))
    return members


def near_duplicates(docs: DataFrame, work: WorkFolder, n: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """For each document: doc_id, n_shingles and component_id.

    Two documents are linked when their sets of n-word shingles have at least the given
    similarity; component_id is the smallest doc_id that links lead to. No link between
    different texts is missed. Texts that are null or blank have no shingles and no links.
    Rows that repeat a doc_id count as that document; rows without doc_id stay alone with
    a null component_id. An empty table gives an empty result.

    Equal sets are first made one. Documents that share a key form families, and large ones
    are divided by stronger keys. Each family is compared exactly, in tiles of bounded size,
    every pair of tiles in a task of its own.
    """
    bound_batches(docs.sparkSession)
    sizes = work.keep(set_sizes(docs, n))
    classes = sizes.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("group_size"), F.max("size").alias("size")
    )
    classes = work.keep(classes)
    families = components(candidate_links(docs, n, threshold), work)
    leaders = classes.select(F.col("leader").alias("node"), "size")
    members = work.keep(families.join(leaders, "node").withColumnRenamed("node", "doc_id"))
    members = _divide(docs, members, work, n, threshold)
    # Members grow with the documents; this join moves each text once at any size and sorts none.
    texts = work.keep(docs.select("doc_id", "text").join(members.hint("shuffle_hash"), "doc_id"))
    tiles = texts.groupBy("component").agg(_tiles(), F.count("*").alias("members")).where("members > 1")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = texts.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int")).withColumn("other", other)
    dealt = dealt.select("component", F.least("tile", "other").alias("first"), F.greatest("tile", "other").alias("second"), "tile", "doc_id", "text")
    # The join has dealt the rows by family; without this a family's pairs of tiles would stay in one task.
    dealt = dealt.repartition("component", "first", "second")
    links = dealt.groupBy("component", "first", "second").applyInArrow(_compare(n, threshold), "a long, b long")
    found = work.keep(components(links, work).withColumnRenamed("node", "leader"))
    work.drop(texts)
    joined = work.keep(classes.join(found, "leader", "left").select("set_id", "n_shingles", "group_size", F.coalesce("component", "leader").alias("component_id")))
    grouped = with_groups(sizes.where("n_shingles > 0"), joined, ["set_id", "n_shingles"], sizes.count())
    alone = sizes.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", "component_id").union(alone.select("doc_id", "n_shingles", "component_id"))


def drop_near_duplicates(docs: DataFrame, work: WorkFolder, n: int = 5, threshold: Fraction = Fraction(4, 5)) -> DataFrame:
    """The documents with one of each group of near duplicates, all columns unchanged."""
    found = near_duplicates(docs, work, n, threshold)
    losers = work.keep(found.where("component_id <> doc_id").select(F.col("doc_id").alias("_loser")).distinct()).hint("shuffle_hash")
    return docs.join(losers, docs["doc_id"] == losers["_loser"], "left_anti")
