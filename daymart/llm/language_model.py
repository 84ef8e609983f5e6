"""How likely texts are under a model of the corpus: prediction by partial matching."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymart.llm.toxicity import fold
from daymart.llm.words import Words, find_words, mix, slices, take_spans
from daymart.sinks.staging import materialize

#: Bytes of text that are counted and scored together, which bounds a task's memory.
BATCH_BYTES = 16 << 20
#: Bytes of text whose contexts are looked up at once.
SLICE_BYTES = 1 << 20
#: Context bytes at most; with the next byte they fill 56 bits.
LONGEST = 6
#: Context bytes unless asked otherwise.
ORDER = 5
#: Parts into which contexts are dealt by their last two bytes; as many hold the tokens.
PARTS = 1024
#: Runs of contexts that are merged at once.
RUNS = 64
_SPACE, _END = 0x20, 0x0A
#: The token that ends a text, among hashes of words.
_LAST = 0
#: Beside pairs of bytes: all tokens learnt, and the different ones among them.
_TOTAL, _KINDS = -1, -2


@dataclass
class Trie:
    """Byte contexts by length: sorted keys of context and next byte with their counts, and per
    context its total, its number of different next bytes and how often these follow the
    context that is one byte shorter, where they are excluded after an escape."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool))


def build_trie(codes: np.ndarray, counts: np.ndarray, order: int, low: Trie | None = None) -> Trie:
    """The trie of all contexts up to ``order`` bytes from the counts of the longest ones. If
    these are only some, ``low`` has the shorter contexts that they share with others."""
    grams, contexts = ([], []) if low is None else (list(low.grams), list(low.contexts))
    for k in range(len(grams), order + 1):
        keys, where = np.unique(codes & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        n = np.bincount(where, counts, len(keys))
        context, first = np.unique(keys >> 8, return_index=True)
        excluded = np.zeros(len(context))
        if k and len(keys):
            at, _ = _find(grams[k - 1][0], keys & ((1 << 8 * k) - 1))
            excluded = np.add.reduceat(grams[k - 1][1][at], first)
        total = np.add.reduceat(n, first) if len(keys) else n
        grams.append((keys, n))
        contexts.append((context, total, np.diff(np.append(first, len(keys))), excluded))
    return Trie(grams, contexts)


def byte_codes(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text: the ``order`` bytes before it, back to the text's start, and
    the byte itself as one number. Also each text's first place. Texts are their lower-cased
    words with a space after each, and an end."""
    sizes = words.ends - words.starts
    text = np.repeat(np.arange(len(words.first) - 1), words.counts())
    begin = np.cumsum(sizes + 1) - sizes - 1 + text
    first = np.append(0, np.cumsum(np.bincount(text, sizes + 1, len(words.first) - 1).astype(np.int64) + 1))
    data = np.full(first[-1], _SPACE, np.int64)
    data[first[1:] - 1] = _END
    spelt = np.frombuffer(take_spans(words.data, words.starts, words.ends).buffers()[2] or b"", np.uint8)
    data[np.arange(len(spelt)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)] = spelt
    place = np.arange(len(data)) - np.repeat(first[:-1], np.diff(first))
    codes = data.copy()
    for k in range(1, order + 1):
        codes[k:] |= np.where(place[k:] >= k, data[:-k], 0) << 8 * k
    return codes, first


def code_scores(codes: np.ndarray, trie: Trie) -> np.ndarray:
    """The log10 probability of each byte after its context. The longest context that was seen
    predicts the byte or escapes to the next shorter one, which leaves out the bytes that the
    longer one has. Each different next byte gives half of one occurrence to the escape."""
    score = np.zeros(len(codes))
    left = np.arange(len(codes))
    gone, gone_kinds = np.zeros(len(codes)), np.zeros(len(codes))
    for k in range(len(trie.grams) - 1, -1, -1):
        code = codes[left] & ((1 << 8 * (k + 1)) - 1)
        context, total, kinds, excluded = trie.contexts[k]
        if not len(context):
            continue
        at, known = _find(context, code >> 8)
        gram, seen = _find(trie.grams[k][0], code)
        fresh = np.where(known, kinds[at] - gone_kinds, 0)
        rest = np.where(fresh > 0, total[at] - gone, 1)
        score[left] += np.log10(np.where(seen, trie.grams[k][1][gram] - 0.5, np.where(fresh > 0, fresh / 2, 1)) / rest)
        gone = np.where(known, excluded[at], gone)[~seen]
        gone_kinds = np.where(known, kinds[at], gone_kinds)[~seen]
        left = left[~seen]
    score[left] -= np.log10(257)
    return score


def merge_counts(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run of distinct codes with their summed counts from several such runs."""
    joined = np.concatenate(codes)
    order = np.argsort(joined, kind="stable")  # quick on runs that are sorted already
    joined = joined[order]
    first = np.flatnonzero(np.append(True, joined[1:] != joined[:-1])[: len(joined)])
    return joined[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, np.int64)


def distinct_codes(table: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted codes of all bytes in ``text``, and how often each is in texts to ``learn``."""
    found = []
    for part in slices(table.select(["text", "learn"]).combine_chunks().to_batches(), "text", SLICE_BYTES):
        codes, begin = byte_codes(find_words(part.column("text")), order)
        learn = np.repeat(np.array(part.column("learn")), np.diff(begin))
        found.append(np.unique(codes[learn], return_counts=True))
        other = np.unique(codes[~learn])
        found.append((other, np.zeros(len(other), np.int64)))
    return merge_counts(*zip(*found, strict=True))


def code_parts(codes: np.ndarray) -> np.ndarray:
    """The part that each code belongs to, the same for all contexts with the same last two bytes."""
    return (mix(((codes >> 8) & 0xFFFF).astype(np.uint64) + np.uint64(1)) % np.uint64(PARTS)).astype(np.int32)


def token_counts(hashes: np.ndarray, learn: np.ndarray, ends: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted tokens of a batch by their hashes, and how often each is in texts to learn."""
    tokens, which = np.unique(np.append(hashes.view(np.int64), _LAST), return_inverse=True)
    return tokens, np.bincount(which, np.append(learn, ends), len(tokens)).astype(np.int64)


def token_parts(tokens: np.ndarray) -> np.ndarray:
    return (tokens.view(np.uint64) % np.uint64(PARTS)).astype(np.int32) + PARTS


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes first, which sorted ones repeat."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T), "zstd", asbytes=True)


def unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    raw = pa.decompress(data, size * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, size).T).view(kind).ravel()


_RUN = "part int, run int, size int, codes binary, counts binary"
_PRICED = "part int, run int, size int, codes binary, prices binary"


def _merge_runs(table: pa.Table) -> pa.Table:
    """The runs of one part and the same ``above`` as one run."""
    rows = table.to_pylist()
    codes, counts = merge_counts([unpack(r["codes"], r["size"], np.int64) for r in rows], [unpack(r["counts"], r["size"], np.int64) for r in rows])
    return pa.table({"part": pa.array([rows[0]["part"]], pa.int32()), "run": pa.array([rows[0]["above"]], pa.int32()), "size": pa.array([len(codes)], pa.int32()), "codes": [pack(codes)], "counts": [pack(counts)]})


def _hand_down(runs: pa.Table, merged: pa.Table) -> pa.Table:
    """The runs with the prices that their codes have in the run they were merged into."""
    top = merged.to_pylist()[0]
    codes, prices = unpack(top["codes"], top["size"], np.int64), unpack(top["prices"], top["size"], np.float64)
    own = [pack(prices[np.searchsorted(codes, unpack(r["codes"], r["size"], np.int64))]) for r in runs.select(["size", "codes"]).to_pylist()]
    return runs.select(["part", "run", "size", "codes"]).append_column("prices", pa.array(own, pa.binary()))


def price_codes(runs: DataFrame, width: int, order: int) -> tuple[DataFrame, int, int]:
    """The log10 probability of every code and the count of every token in every run, learnt
    from all runs; also the number of all tokens and of different ones.

    ``runs`` has a row for each part and run (0 to ``width`` - 1). Runs are merged `RUNS` at a
    time until each part has one. Its contexts are priced once, and the prices go back the same
    way, so that no task holds more than `RUNS` runs of a part, however many there are.
    """
    levels = [runs.withColumn("above", F.floor(F.col("run") / RUNS).cast("int"))]
    while width > 1:
        merged = materialize(levels[-1].groupBy("part", "above").applyInArrow(_merge_runs, _RUN))
        levels.append(merged.withColumn("above", F.floor(F.col("run") / RUNS).cast("int")))
        width = -(-width // RUNS)
    top = levels.pop().drop("above")

    def pairs(batches):
        for batch in batches:
            for row in batch.to_pylist():
                counts = unpack(row["counts"], row["size"], np.int64)
                if row["part"] < PARTS:
                    codes, where = np.unique(unpack(row["codes"], row["size"], np.int64) & 0xFFFF, return_inverse=True)
                    counts = np.bincount(where, counts, len(codes))
                else:
                    codes, counts = np.array([_TOTAL, _KINDS]), np.array([counts.sum(), (counts > 0).sum()], np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "c"])

    # At most 65,538 rows, however much text there is.
    short = top.mapInArrow(pairs, "code long, c double").groupBy("code").agg(F.sum("c").alias("c")).where("c > 0").toArrow()
    short_codes, short_counts = np.array(short["code"], np.int64), np.array(short["c"], np.float64)
    total, kinds = (int(short_counts[short_codes == k].sum()) for k in (_TOTAL, _KINDS))
    low = runs.sparkSession.sparkContext.broadcast(build_trie(short_codes[short_codes >= 0], short_counts[short_codes >= 0], 1))

    def price(batches):
        """Contexts with the same last two bytes are together, with all that they escape to."""
        for batch in batches:
            for row in batch.to_pylist():
                codes, n = unpack(row["codes"], row["size"], np.int64), unpack(row.pop("counts"), row["size"], np.int64)
                row["prices"] = pack(n.astype(float) if row["part"] >= PARTS else code_scores(codes, build_trie(codes[n > 0], n[n > 0].astype(float), order, low.value)))
                yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("run", pa.int32()), ("size", pa.int32()), ("codes", pa.binary()), ("prices", pa.binary())]))

    priced = top.mapInArrow(price, _PRICED)
    for below in reversed(levels):
        priced = below.groupBy("part", "above").cogroup(priced.groupBy("part", "run")).applyInArrow(_hand_down, _PRICED)
    return priced, total, kinds


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score whole texts by a model learnt from some of them.

    ``docs`` has ``id``, ``text`` (null: empty) and ``learn``, true for the texts to learn from;
    other columns are ignored, rows may repeat. The model predicts every byte of a text from up
    to ``order`` (2 to 6) bytes before it, across words, by how often the learnt texts go on
    like this. Tokens, for comparison, are the lower-cased words and one end for each text.

    Words are told apart by 64-bit hashes. Texts are dealt into batches of about `BATCH_BYTES`. Each batch gets the prices of its own
    distinct tokens and contexts from all texts, so no task or driver holds the model.
    Returns ``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (log10 by single
    tokens, each count plus 0.1) and ``score`` (log10 by the model).
    """
    if not 2 <= order <= LONGEST:
        raise ValueError(f"order must be 2 to {LONGEST}")
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    batches = size // BATCH_BYTES + 1
    dealt = docs.withColumn("batch", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(batches)).cast("int")).repartition(batches, "batch")

    def count(table: pa.Table) -> pa.Table:
        learn = np.array(table["learn"])
        words = find_words(table["text"].combine_chunks())
        tokens, n = token_counts(words.hashes(), np.repeat(learn, words.counts()), learn.sum())
        codes, times = distinct_codes(table, order)
        rows = []
        for keys, counts, parts in ((codes, times, code_parts(codes)), (tokens, n, token_parts(tokens))):
            by_part = np.argsort(parts, kind="stable")
            own, begin = np.unique(parts[by_part], return_index=True)
            rows += [(part, len(at), pack(keys[at]), pack(counts[at])) for part, at in zip(own, np.split(by_part, begin[1:]), strict=True)]
        part, size, keys, counts = zip(*rows, strict=True)
        run = np.full(len(rows), table["batch"][0].as_py(), np.int32)
        return pa.table({"part": pa.array(part, pa.int32()), "run": run, "size": pa.array(size, pa.int32()), "codes": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})

    runs = materialize(dealt.groupBy("batch").applyInArrow(count, _RUN))
    priced, total, kinds = price_codes(runs, batches, order)
    priced = priced.select(F.col("run").alias("batch"), "part", "size", "prices")
    whole = float(np.log10(total + 0.1 * (kinds + 1)))

    def score(texts: pa.Table, prices: pa.Table) -> pa.Table:
        rows = prices.select(["part", "size", "prices"]).sort_by("part").to_pylist()

        def priced_in(parts: np.ndarray, rows: list[dict]) -> np.ndarray:
            each = np.empty(len(parts))
            each[np.argsort(parts, kind="stable")] = np.concatenate([unpack(r["prices"], r["size"], np.float64) for r in rows])
            return each

        words = find_words(texts["text"].combine_chunks())
        tokens, which = np.unique(np.append(words.hashes().view(np.int64), _LAST), return_inverse=True)
        c = priced_in(token_parts(tokens), [r for r in rows if r["part"] >= PARTS])
        out = {"id": texts["id"], "n_tokens": words.counts() + 1}
        full = words.counts() > 0
        for name, each in (("known", c > 0), ("base", np.log10(c + 0.1) - whole)):
            each = each[which].astype(float)
            sums = np.full(len(texts), each[-1])
            sums[full] += np.add.reduceat(each[:-1], words.first[:-1][full]) if full.any() else 0
            out[name] = sums
        found = []
        for part in slices(texts.select(["text"]).combine_chunks().to_batches(), "text", SLICE_BYTES):
            codes, begin = byte_codes(find_words(part.column("text")), order)
            codes, where = np.unique(codes, return_inverse=True)
            found.append((codes, where.astype(np.int32), begin[:-1]))
        codes = np.unique(np.concatenate([codes for codes, _, _ in found]))
        each = priced_in(code_parts(codes), [r for r in rows if r["part"] < PARTS])
        sums = [np.add.reduceat(each[np.searchsorted(codes, own)][where], begin) for own, where, begin in found]
        return pa.table(out | {"known": out["known"].round().astype(np.int64), "score": np.concatenate(sums)})

    kind = dict(docs.dtypes)["id"]
    scored = dealt.groupBy("batch").cogroup(priced.groupBy("batch")).applyInArrow(score, f"id {kind}, n_tokens long, known long, base double, score double")
    return scored.select("id", "n_tokens", F.col("known").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of all documents under a model learnt from nine folds in ten."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_texts(docs.select(F.col("doc_id").alias("id"), "text", (fold("doc_id", 10) != 0).alias("learn")))
    return scored.withColumnRenamed("id", "doc_id").withColumn("held_out", fold("doc_id", 10) == 0)
