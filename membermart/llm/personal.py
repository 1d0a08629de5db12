"""Finding personal data and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.
Words beside them may still identify the same person after masking, for instance a name
that only ever appears with one phone number. How much a word reveals is estimated from
the corpus: the information that its presence gives about the protected value, as a share
of the value's own information content, both from the number of documents they occur in.
Words at or above a threshold are reported with the value, and ``sanitised`` puts a general
term in the place of both.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.llm.spans import SPANS, documents_with, listed, of_kinds, without_spans
from membermart.llm.tables import read_table, scan_texts
from membermart.llm.words import ALPHANUMERIC, hash_slices, split_words
from membermart.session import written

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of a protected value that may give it away.
NEAR_WORDS = 6
#: Share of a value's information that a word may disclose before it is masked too.
DISCLOSURE = 0.8
#: Different contexts in which word and value must meet; fewer are no evidence.
LEAST_CONTEXTS = 3
#: Size of the table of hashed words that the counting pass keeps in memory.
SLOTS = 1 << 22

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_DIGITS = bytes(1 if 0x30 <= b <= 0x39 else 0 for b in range(256))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters cost no repeated search."""
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, m.end()))
            last = m.end()
    return found


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Protected values in the order of KINDS, then by start."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text)
                    if 9 <= sum(c.isdigit() for c in m[0]) <= 15]


def _hash(*parts: bytes) -> int:
    return xxhash.xxh3_64_intdigest(b"\0".join(parts)) - (1 << 63)


def nearby_words(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Words close to each protected value, with the value, the context's hash and the word's place."""
    places = [m.span() for m in WORD.finditer(text)]
    starts, out, taken = [a for a, _ in places], [], []
    for _, a, b in sorted(spans, key=lambda s: s[1:]):  # stretches of protected values, apart and in order
        if taken and a <= taken[-1][1]:
            taken[-1] = taken[-1][0], max(b, taken[-1][1])
        else:
            taken.append((a, b))
    free = lambda a, b: not (i := bisect_left(taken, (b,))) or taken[i - 1][1] <= a
    for kind, a, b in spans:
        i, j = bisect_left(starts, a), bisect_left(starts, b)
        near = [p for p in places[max(0, i - NEAR_WORDS):i] + places[j:j + NEAR_WORDS]
                if free(*p)]
        words = [text[x:y].encode().lower() for x, y in near]
        value, context = _hash(kind.encode(), text[a:b].encode()), _hash(*words)
        out += [{"value": value, "context": context, "start": x, "end": y, "word": word}
                for (x, y), word in zip(near, words)]
    return out


def protected_values(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, digest of the text, spans, and near (the words close by).

    ``new_value`` and ``new_pair`` mark a document's first word beside a value, and its first
    meeting of that value and word, so that documents can be counted.
    """
    def scan():
        def one(ids, text, offsets):
            spans, near, digests = [[] for _ in ids], [[] for _ in ids], [0] * len(ids)
            likely = documents_with(text.translate(_DIGITS), offsets, (b"\1",)) | documents_with(text, offsets, (b"@",))
            for d in likely:
                data = text[offsets[d]:offsets[d + 1]]
                doc = data.decode()
                found = find_spans(doc)
                if found:
                    spans[d] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
                    near[d] = nearby_words(doc, found)
                    digests[d] = xxhash.xxh3_64_intdigest(data) - (1 << 63)
            words = [w.pop("word") for row in near for w in row]
            ends = np.cumsum([len(w) for w in words]).astype(np.int64)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64) if words else ends
            hashes = iter(hash_slices(b"".join(words), starts, ends).view(np.int64).tolist())
            for row in near:
                seen = set()
                for w in row:
                    w["word"] = next(hashes)
                    pair = w["value"], w["word"]
                    w["new_value"], w["new_pair"] = w["value"] not in seen, pair not in seen
                    seen.update((w["value"], pair))
            return {"doc_id": ids, "digest": pa.array(digests, pa.int64()),
                    "spans": pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                                 ("end", pa.int32())]))),
                    "near": pa.array(near, pa.list_(pa.struct([
                        ("value", pa.int64()), ("context", pa.int64()), ("word", pa.int64()),
                        ("start", pa.int32()), ("end", pa.int32()),
                        ("new_value", pa.bool_()), ("new_pair", pa.bool_())])))}
        return one

    return scan_texts(docs, scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest long, spans {SPANS}, "
                      "near array<struct<value:long,context:long,word:long,start:int,end:int,new_value:boolean,new_pair:boolean>>")


def document_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """In how many documents of the corpus each of the hashed ``words`` occurs: word, documents.

    The pass over all texts keeps words whose hash falls in a marked slot of a table of fixed
    size; a join with the words then drops those that only share a slot.
    """
    slots = np.zeros(SLOTS, dtype=bool)
    marked = words.select(F.pmod("word", F.lit(SLOTS)).alias("slot")).distinct()  # SLOTS rows at most
    slots[marked.toPandas()["slot"].to_numpy(dtype=np.int64)] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(slots))

    def scan():
        wanted = np.unpackbits(shared.value).astype(bool)

        def one(ids, text, offsets):
            found = split_words(text, offsets, ALPHANUMERIC)
            h = found.hashes().view(np.int64)
            keep = np.flatnonzero(wanted[h & (SLOTS - 1)])
            doc = np.searchsorted(found.first, keep, side="right")
            pairs = np.unique(np.stack([h[keep], doc]), axis=1) if len(keep) else np.zeros((2, 0), np.int64)
            word, n = np.unique(pairs[0], return_counts=True)
            return {"word": pa.array(word, pa.int64()), "documents": pa.array(n, pa.int64())}
        return one

    counts = scan_texts(docs, scan, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    return counts.join(words.select("word").distinct(), "word")


def revealing_words(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs of value and word where the word discloses the value: value, word, disclosure.

    All numbers of documents include copies; only contexts count once.
    """
    near = values.where(F.size("near") > 0).select(F.explode("near").alias("n")).select("n.*")
    together = near.groupBy("value", "word").agg(F.countDistinct("context").alias("contexts"),
                                                 F.count_if("new_pair").alias("both"))
    together = written(together.where(F.col("contexts") >= LEAST_CONTEXTS), "revealing-candidates")
    per_value = near.groupBy("value").agg(F.count_if("new_value").alias("with_value"))
    total = docs.count()
    with_word = document_counts(docs, together)
    information = F.log2(F.lit(float(total)) / F.col("with_value"))
    given = F.log2(F.lit(float(total)) * F.col("both") / (F.col("with_value") * F.col("documents")))
    return (together.join(per_value, "value").join(with_word, "word")
            .withColumn("disclosure", given / F.greatest(information, F.lit(1e-9)))
            .where(F.col("disclosure") >= DISCLOSURE).select("value", "word", "disclosure"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the spans of personal data: protected values by kind and start, then revealing words.

    Null and empty texts have none; repeated rows each get a row.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    values = written(protected_values(docs), "protected-values")
    near = values.where(F.size("near") > 0).select("digest", F.explode("near").alias("n")).select("digest", "n.*")
    word = F.struct(F.lit("word").alias("kind"), "start", "end")
    more = (near.distinct().join(revealing_words(docs, values), ["value", "word"])
            .groupBy("digest").agg(F.array_sort(F.collect_set(word)).alias("more")))
    plain = values.where(F.size("spans") == 0).select("doc_id", "spans")
    marked = values.where(F.size("spans") > 0).join(more, "digest", "left")
    return plain.union(marked.select("doc_id", F.concat("spans", F.coalesce("more", F.array().cast(SPANS)))))


def sanitised(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with every protected value and revealing word replaced by its kind in brackets.

    All other columns and rows stay as they are, and so do texts without personal data.
    """
    row = F.struct(*docs.columns)
    found = find_personal_data(docs.select(row.alias("doc_id"), F.col(text_col).alias("text")))
    clean = without_spans(F.col("doc_id")[text_col], F.col("spans"))
    return found.select(*[(clean if c == text_col else F.col("doc_id")[c]).alias(c) for c in docs.columns])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a checksum of the protected values' spans, and all spans as text."""
    spans = F.col("spans")
    count = lambda kind: F.size(of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}")
    return find_personal_data(docs).select("doc_id", *map(count, KINDS),
                                           F.sha2(listed(of_kinds(spans, KINDS)), 256).alias("base_sha256"),
                                           listed(spans).alias("spans"))


def personal_data_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data of every document."""
    return personal_data_report(read_table(spark, source_dir, "documents"))
