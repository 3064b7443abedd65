"""The text operators against plain versions of the same computation, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from contactflow.llm import embedding_dedup, language, mixing, packing, pii, simhash, syncmers, token_counts, toxicity, warc
from contactflow.operators.links import components

WORDS = "river stone amber violet quiet lantern meadow copper thistle harbour willow ember".split()


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: Irregular rows: null, empty, blank, repeated, one word, no letter, very long, characters outside the basic plane.
ODD = [None, "", " \n\t ", "same text", "same text", "word", "12 34 !!", prose(1, 30_000), "🙂🙂 naïve Ünï\x1ccode 🙂"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(i, 5 + i) for i in range(40)]
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "en", 1.0, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score double, length int")


def roots(n: int, pairs) -> list[int]:
    up = list(range(n))
    for a, b in pairs:
        while up[a] != a:
            a = up[a]
        while up[b] != b:
            b = up[b]
        up[max(a, b)] = min(a, b)
    for i in range(n):
        up[i] = up[up[i]]
    return up


def test_components_name_the_smallest_node(spark):
    draw = random.Random(3)
    pairs = [(i, i + 1) for i in range(0, 40)] + [(draw.randrange(50, 120), draw.randrange(50, 120)) for _ in range(40)] + [(200, 200)]
    found = dict(components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long")).collect())
    expected = roots(201, pairs)
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert found == {i: expected[i] for i in linked}


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, docs):
    long = prose(77, 900).split()
    near = [" ".join(long[:i] + ["changed"] + long[i + 1:]) for i in range(0, 900, 45)]
    texts = [r["text"] for r in docs.orderBy("doc_id").collect()] + near
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in simhash.near_duplicates(rows).collect()}
    prints = [plain_simhash(t) for t in texts]
    groups = roots(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4])
    assert [found[i]["fingerprint"] % 2 ** 64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == groups
    assert len(set(groups[-len(near):])) < len(near)


def test_simhash_blocks_find_every_pair_of_a_hot_key(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    prints = [(i, 1 << (i % 60) | 1 << (i * 7 % 60)) for i in range(120)]
    found = simhash.link_groups(spark.createDataFrame(prints, "doc_id long, fingerprint long")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 32)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((30, 24))
    vectors = [list(map(float, centres[i % 30] + draw.standard_normal(24) * 0.15)) for i in range(150)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]]]
    bad = [None, [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] * 24, [], [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + bad)), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(rows, recall=0.999999).collect()}
    units = np.array(vectors, np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    assert [found[i]["n_links"] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == roots(len(vectors), zip(*np.nonzero(linked)))
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(len(vectors), len(found)))


def test_embedding_links_just_above_the_threshold_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 256)
    draw = np.random.default_rng(3)
    first, second = draw.standard_normal((2, 1500, 24))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    second -= (first * second).sum(axis=1, keepdims=True) * first
    second /= np.linalg.norm(second, axis=1, keepdims=True)
    vectors = np.concatenate([first, 0.901 * first + np.sqrt(1 - 0.901 ** 2) * second])
    linked = vectors @ vectors.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(rows).collect()}
    assert [found[i]["n_links"] for i in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == roots(len(vectors), zip(*np.nonzero(linked)))


#: Invented personal data and look-alikes.
PRIVATE = ["write to a.b@c.example, x@y or @z.example", "a@b@c.d.e.", "10.0.0.1 and 999.1.1.1 and 1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
           "4111 1111 1111 1112", "+1 (555) 010-9999 x", "+12", "1.2.3", "9" * 5000, "a" * 5000 + "@", "+1 2 3 4 5 6 7 8 9 0-", ""]


def test_fixed_formats_equal_their_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, body: str) -> bool:
        digits = re.sub("[^0-9]", "", body)
        return {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in body.split(".")),
                "card": 12 <= len(digits) <= 19 and pii.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]

    draw = random.Random(4)
    mixed = ["".join(draw.choices("0123456789. +-()@ab", k=60)) for _ in range(400)]
    for text in PRIVATE + mixed:
        expected = {(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])}
        assert set(pii.base_spans(text)) == expected, text


def test_trees_add_loose_formats_and_leave_clean_texts(spark):
    draw = random.Random(6)
    texts = [f"{prose(i, 9)} call +1 ({draw.randint(200, 999)}) {draw.randint(200, 999)}-{draw.randint(1000, 9999)} or u{i}@mail.example now" for i in range(300)]
    detector = pii.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    loose, clean = "call (555) 010-9999 today", prose(5, 80)
    rows = spark.createDataFrame([(loose,), (clean,), (None,), (texts[0],)], "text string")
    found = [r[0] for r in rows.select(pii.personal_data(spark, detector, F.col("text"))).collect()]
    assert [s["kind"] for s in found[0]] == ["phone"] and not found[0][0]["base"]
    assert found[1] == found[2] == []
    masked = [r[0] for r in rows.select(pii.redacted(spark, detector, F.col("text"))).collect()]
    assert masked[:3] == ["call [PHONE] today", clean, None] and "[PHONE]" in masked[3] and "[EMAIL]" in masked[3]


def test_trees_find_numbers_side_by_side_and_disguised_addresses(spark):
    def number(i: int, size: int = 15) -> str:
        digits = "".join(random.Random(i).choices("0123456789", k=size))
        return next(digits + c for c in "0123456789" if pii.luhn(digits + c))

    # Made up: card numbers, IP and phone numbers of nobody.
    texts = [f"{prose(i, 9)} card {number(i)} from 10.{i % 256}.{i * 7 % 256}.{i % 200} or +1 555 {i % 900 + 100} {i * 13 % 9000 + 1000} now" for i in range(600)]
    detector = pii.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    first, second = number(9001), number(9002)
    text = f"pay {first} {second} today"
    assert pii.base_spans(text) == []
    assert [text[a:b] for kind, a, b, _ in pii.find(text, detector) if kind == "card"] == [first, second]
    assert pii.masked(text, pii.find(text, detector)) == "pay [CARD] [CARD] today"
    assert [s[0] for s in pii.find("host 10[.]20[.]30[.]4 is down", detector)] == ["ip"]
    assert [s[0] for s in pii.find("host 2001:db8:0:1:2:3:4:1 is down", detector)] == ["ip"]
    for clean in ("at 12:30:45 today", "std::vector a::b", "2026-05-01 12:30:45 2026-05-02", "mac aa:bb:cc:dd:ee:ff", "1 2 3 4 5 6 7 8 9 " * 20, " ".join(map(str, range(1950, 2020))), prose(8, 300)):
        assert pii.find(clean, detector) == [], clean


def test_token_counts_equal_greedy_search(spark, docs, tokenizer):
    vocabulary = ["a", "ab", "abc", "bcd", "cd", "d", "e", "abcde", "deab"]
    counter = token_counts.PieceCounter(vocabulary)
    draw = random.Random(8)
    for word in ["", *("".join(draw.choices("abcdex", k=draw.randint(1, 14))) for _ in range(500))]:
        rest, pieces = word, 0
        while rest:
            rest = rest[max([1, *(len(v) for v in vocabulary if rest.startswith(v))]):]
            pieces += 1
        assert counter.count(word) == pieces, word
    found = dict(docs.select("doc_id", token_counts.token_count(F.col("text"), tokenizer)).collect())
    assert found[0] == found[1] == found[2] == 0 and found[3] == found[4] == 2


def test_pieces_round_trip_and_fill_sequences(spark, docs, tokenizer):
    from tokenizers import Tokenizer

    pieces = packing.tokenized_pieces(docs, tokenizer, 256)
    pieces.write.mode("overwrite").parquet(path := f"{spark.sparkContext.getCheckpointDir()}/test_pieces")
    rows = packing.assign(spark.read.parquet(path), 256).orderBy("doc_id", "piece").collect()
    encoder, ids, places = Tokenizer.from_file(tokenizer), {}, {}
    for r in rows:
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and r["length"] * 4 == len(r["ids"])
        ids[r["doc_id"]] += struct.unpack(f"<{r['length']}I", r["ids"])
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in docs.collect():
        assert ids[r["doc_id"]] == encoder.encode(r["text"] or "", add_special_tokens=False).ids + [1]
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 256
    assert len(places) <= -(-sum(map(len, ids.values())) // 256) + 1


def test_word_ids_equal_the_tokenizers_own(tokenizer):
    from tokenizers import Tokenizer

    encoder, ids = Tokenizer.from_file(tokenizer), packing.word_ids(tokenizer)
    draw = random.Random(12)
    letters = [chr(c) for c in range(0x41, 0x600) if chr(c).isalpha()]
    made = ["".join(draw.choices(letters, k=draw.randint(1, 6))) + draw.choice(["", ".", ",", "!"]) for _ in range(3000)]
    for word in ["<|endoftext|>", "a<|endoftext|>b", "<|EndOfText|>", "ΟΔΟΣ", "İ.", "e\u0301t", "\u212aelvin", "l'été", "Été,", "ʹa", *made]:
        assert list(struct.unpack(f"<{len(ids[word]) // 4}I", ids[word])) == encoder.encode(word, add_special_tokens=False).ids, word


def test_plan_places_every_length_once():
    draw = random.Random(9)
    for _ in range(60):
        counts = Counter(draw.choices(range(1, 65), k=draw.randint(0, 300)))
        placed = Counter()
        for times, items in packing.plan(counts, 64):
            assert times > 0 and sum(k * n for k, n in items) <= 64
            for k, n in items:
                placed[k] += n * times
        assert placed == counts


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix(docs, [3, 1, 2]).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(rows) == len(texts)
    sizes, targets = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}
    level = max(targets[s] / weight[s] for s in order)
    assert all(targets[s] == pytest.approx(min(2 * sizes[s], level * weight[s])) for s in order)
    taken = Counter()
    for r in rows:
        taken[r["source"]] += r["copies"] * r["size"]
    # Each source comes as near as one document allows.
    largest = {s: max(r["size"] for r in rows if r["source"] == s) for s in sizes}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes), (taken, targets)
    assert Counter(mixing.mix(docs.repartition(7), [3, 1, 2]).collect()) == Counter(rows)


def test_small_documents_bring_a_source_close_to_its_target(spark):
    docs = spark.createDataFrame([(i, f"s{i % 2}", prose(i, 1 + i % 9)) for i in range(3000)], "doc_id long, source string, text string")
    taken, targets = Counter(), {}
    for r in mixing.mix(docs, [3, 1], share=0.7).collect():
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 5 for s, t in targets.items())


def test_archives_round_trip(spark):
    big = "<p>" + prose(2, 300)
    pages = [(1, "http://a.example/x\r\ny", big), (2, None, big), (5, "http://b.example", big), (3, "u", None), (4, "u", ""), (6, "u", "small"), (7, "u", "small")]
    pages += [(100 + i, "u", f"<html><body>{prose(i, 90)}</body></html>") for i in range(60)]
    path = f"{spark.sparkContext.getCheckpointDir()}/test_archives"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), path)
    found = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert found.keys() == {p[0] for p in pages}
    for page, _, html in pages:
        body, revisit = (html or "").encode(), page in (1, 2)
        r = found[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha1(body).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else body)


@pytest.mark.parametrize("change", [(b"WARC/1.1", b"WARC/9.9"), (b"Content-Length: 5", b"Content-Length: 4"), (b"hello", b"jello"), (b"WARC-Date: ", b"WARC-Date")])
def test_damaged_records_are_refused(change):
    record = warc.encode_record(1, "u", b"hello", 5, hashlib.sha1(b"hello").hexdigest(), None)
    assert warc.decode_record(record)["payload"] == b"hello"
    with pytest.raises(ValueError):
        warc.decode_record(record.replace(*change))


def test_anchors_depend_on_their_run_alone(spark, docs):
    passage, rows = prose(11, 60), []
    for before, after in (("", ""), (prose(12, 31), ""), (prose(13, 17), prose(14, 40))):
        rows.append((f"{before} {passage}\n{after}",))
    found = [set(r[0]) for r in spark.createDataFrame(rows, "text string").select(syncmers.anchors(F.col("text"))).collect()]
    assert found[0] <= found[1] and found[0] <= found[2] and 8 < len(found[0]) < 56
    odd = {r[0]: r[1] for r in docs.select("doc_id", syncmers.anchors(F.col("text"))).collect()}
    assert odd[0] == odd[1] == odd[2] == [] and odd[3] == odd[4] != [] and len(odd[5]) == 1


def test_anchors_survive_edits_in_any_script_and_length(spark):
    draw = random.Random(15)
    unspaced = "".join(chr(draw.randrange(0x4E00, 0x9F00)) for _ in range(400))
    sides = prose(16, 40)
    pairs = [(unspaced, unspaced[:300] + unspaced[:100]), (unspaced[:40], unspaced[:30] + unspaced[90:100]),
             (sides[:99], sides[:101]), (sides[:199], sides[:201])]
    both = spark.createDataFrame(pairs, "a string, b string").select(syncmers.anchors(F.col("a")).alias("a"), syncmers.anchors(F.col("b")).alias("b"))
    found = both.select(syncmers.likeness(F.col("a"), F.col("b"))).collect()
    assert min(r[0] for r in found[:2]) > 0.5 and min(r[0] for r in found[2:]) > 0.8, found


def test_anchors_equal_a_plain_search_for_runs(spark):
    text = prose(21, 120)
    size, pieces, step = syncmers.PIECE, syncmers.PIECES, syncmers.PIECE
    parts = spark.createDataFrame([(i, *text[i:i + size]) for i in range(len(text) - size + 1)], "i int, a string, b string, c string, d string")
    found = [r[1] for r in parts.select("i", F.hash(*[F.hash(c) for c in "abcd"])).orderBy("i").collect()]
    runs = [found[i:i + pieces] for i in range(len(found) - pieces + 1)]
    closed = [r[::step] for r in runs if min(r) in (r[0], r[-1])]
    names = [f"p{k}" for k in range(len(closed[0]))]
    hashed = spark.createDataFrame([(i, *r) for i, r in enumerate(closed)], "i int, " + ", ".join(f"{n} int" for n in names))
    expected = [r[1] for r in hashed.select("i", F.hash(*names)).orderBy("i").collect()]
    ours, same = spark.createDataFrame([(text, text[:300] + "#" + text[300:])], "t string, u string").select(
        syncmers.anchors(F.col("t")), syncmers.in_place(syncmers.anchors(F.col("t")), syncmers.anchors(F.col("u")))).first()
    assert ours == expected and len(expected) > 20
    assert 0 < same < len(expected)


def test_next_row_wraps_round_and_crosses_ranges(spark):
    ids = random.Random(5).sample(range(10_000), 500)
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "k long, v string").repartition(5)
    found = dict(syncmers.with_next(rows, "k", {"after": "v"}).select("k", "after").collect())
    order = sorted(ids)
    assert found == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    alone = syncmers.with_next(rows.where(F.col("k") == ids[0]), "k", {"after": "v"})
    assert [r["after"] for r in alone.collect()] == [f"t{ids[0]}"]


def test_toxicity_sees_through_disguise_and_spares_exceptions(spark):
    rows = [(i, prose(i, 40) + (" you zorkwit" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit(data, data, exceptions=("zorkwit lane",))
    texts = ["you zorkwit", "YOU Z0RKW1T", "a zоrkwіt", prose(900, 30), "meet at zorkwit lane", "", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(toxicity.score(spark, lexicon, F.col("text"))).collect()]
    assert min(found[:3]) >= 0.7 and max(found[3:]) < 0.3


def test_language_of_held_out_texts(spark):
    tongues = {"aa": "kolo miru veta sano pelu".split(), "bb": "schrag dwint plof kracht vlie".split()}
    rows = [(" ".join(random.Random(i).choices(tongues[k], k=12)), k) for i in range(60) for k in tongues]
    model = language.fit(spark.createDataFrame([*rows[:80], (None, "aa"), ("x", None)], "text string, lang string"))
    odd = [(None, "und"), ("", "und"), ("12 !?", "und")]
    test = spark.createDataFrame(rows[80:] + odd, "text string, lang string")
    found = test.select("lang", language.predict(spark, model, F.col("text")).alias("p")).select("lang", "p.*").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)


def test_empty_tables_give_empty_results(spark, docs, tokenizer):
    none = docs.limit(0)
    assert language.fit(none).languages == [] and pii.fit(none).trees is None
    assert toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int")).weights == {}
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, path := f"{spark.sparkContext.getCheckpointDir()}/no_archives")
    packing.tokenized_pieces(none, tokenizer).write.parquet(pieces := f"{spark.sparkContext.getCheckpointDir()}/no_pieces")
    for result in (simhash.near_duplicates(none), embedding_dedup.near_duplicates(vectors), mixing.mix(none, [1]), warc.read_archives(spark, path),
                   packing.assign(spark.read.parquet(pieces)), syncmers.with_next(none, "doc_id", {"after": "text"})):
        assert result.count() == 0
