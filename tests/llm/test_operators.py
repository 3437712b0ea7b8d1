"""The corpus operators against brute force, round trips and reference libraries, on small rows with
nulls, empty and repeated texts, ties and columns of clashing names.  All texts are made up."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import bpe, chat, nearest, packing, quality, repeats, simhash, toxicity, unigram, urls

SCHEMA = "doc_id long, text string, lang string, key string, row string, ids string"
WORDS = "the of and river stone with bridge is a market in lamp winter to garden that letter for harbour".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    copy = prose(1, 120)
    odd = [None, "", "  \n", "one", "one two", "ÉCOLE Σας\x1cx <|endoftext|>'ll 12½", "x" * 3000, "ab " * 400]
    return [copy, copy, copy + " tail", "head " + copy, prose(2, 300), prose(3, 5000), *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "k", "r", "i") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_bpe_equals_the_library_and_decodes(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = by_id(bpe.decode(bpe.encode(docs, path), path))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_unigram_counts_equal_a_plain_dynamic_programme():
    scores = {"▁": -2.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁ab": -5.0, "ba": -6.0, "aba": -7.0}

    def plain(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(best[-1][0] + unigram.BYTE_SCORE * size, best[-1][1] + size)]
            options += [(best[s][0] + scores[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in scores]
            top = max(o[0] for o in options)
            best.append((top, min(o[1] for o in options if o[0] == top)))
        return best[-1][1]

    words = ["▁" + "".join(random.Random(i).choices("abç字", k=i % 9)) for i in range(300)]
    assert unigram.count_words(unigram.Pieces(scores), words).tolist() == [plain(w) for w in words]


def test_white_space_counts_as_tokens(spark):
    scores = {"▁": -2.0, "▁▁": -3.0, "a": -3.0, "▁a": -4.0}
    texts = {"a a": 2, "a\na": 3, "a\t\n a": 4, "a   a": 3, "\n\n": 3, "a  ": 2, "": 0, None: 0}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(unigram.count_tokens(df, scores))
    assert [found[i]["n_tokens"] for i in range(len(texts))] == list(texts.values())
    assert [found[i]["n_words"] for i in range(len(texts))] == [len((t or "").split()) for t in texts]


def plain_simhash(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs, texts):
    found = by_id(simhash.near_duplicates(docs).where("doc_id IS NOT NULL"))
    prints = [plain_simhash(t) for t in texts]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_links_find_every_pair_up_to_three_bits(spark):
    base, chance = 0x0123456789ABCDEF, random.Random(5)
    prints = sorted({base, *(base ^ sum(1 << b for b in chance.sample(range(63), k % 6)) for k in range(60))})
    rows = spark.createDataFrame(list(enumerate(prints)), "node long, bits long")
    found = {tuple(sorted((r["a"], r["b"]))) for r in simhash.links(rows).collect()}
    assert found == {(i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= 3}


def test_nearest_equals_brute_force(spark):
    chance = np.random.default_rng(3)
    vectors = chance.standard_normal((400, 16)).astype(np.float32)
    vectors[100:200] = vectors[7]  # a large group of equal vectors
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (None, [1.0] * 16), (904, [None] * 16)]
    df = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest.nearest(df, "id % 20 = 0", k=5).orderBy("rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    exact = vectors.astype(float)
    want = {q: [i for i in np.lexsort((np.arange(400), -(exact @ exact[q]))).tolist() if i != q][:5] for q in range(0, 400, 20)}
    assert sum(len({*found[q]} & {*want[q]}) for q in want) >= 0.9 * 100
    assert found[100] == want[100]


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    marked = [{j for i in range(len(d) - 199) if seen[d[i : i + 200]] > 1 for j in range(i, i + 200)} for d in data]
    return [bytes(b for i, b in enumerate(d) if i not in m) for d, m in zip(data, marked, strict=True)]


@pytest.mark.parametrize("family", [repeats.FAMILY, 1])
def test_repeats_equal_brute_force(docs, texts, family):
    passage = "".join(random.Random(9).choices("abcdefgh é", k=260))
    more = [prose(20 + i, 40) + passage[i : 230 + 3 * i] + prose(40 + i, 40) for i in range(9)]
    rows = [*texts, *more, texts[4]]
    df = docs.sparkSession.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = by_id(repeats.remove_repeats(df, family=family))
    assert [bytes(found[i]["kept"]) for i in range(len(rows))] == plain_removal(rows)


def test_shard_merge_gives_the_order_of_one_transform():
    symbols = np.random.default_rng(1).integers(0, 3, (50, 12))
    merged = repeats.merge(symbols, repeats.transform(symbols, np.arange(20)), repeats.transform(symbols, np.arange(20, 50)))
    assert all((a == b).all() for a, b in zip(merged, repeats.transform(symbols, np.arange(50)), strict=True))


def test_quality_counts_and_verdicts(docs, texts):
    found = by_id(quality.judge(docs).where("doc_id IS NOT NULL"))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in (k, k + 1, k + 2)}
        assert (found[i]["n_words"], found[i]["n_repeat_words"]) == (len(words), len(repeated))
    assert found[4]["kept"] and not found[13]["kept"]


def test_copied_junk_does_not_move_the_quality_reference(spark):
    junk = " ".join(f"{i}#{i * 7919}" for i in range(120))  # invented
    rows = [(i, prose(100 + i, 150), "en", f"s{i % 8}") for i in range(80)] + [(1000 + i, junk, "en", f"s{i % 3}") for i in range(80)]
    found = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), source="source"))
    assert all(found[i]["kept"] == (i < 1000) for i in found)


def test_quality_of_unknown_and_unlisted_languages(spark):
    """Texts in four languages and invented junk, with the language known, unknown and unlisted."""
    tongues = {
        "en": "the of and river stone with bridge is a market in lamp winter to garden that letter for harbour",
        "de": "der und Fluss Stein mit Brücke ist ein Markt zu Lampe Winter von Garten die Brief das Häuser Straße",
        "fr": "le et rivière pierre est forêt des marché que lampe été pour jardin la lettre une école les port",
        "pl": "rzeka i kamień w most jest rynek na lampa zima do ogród że list dla przystań się łąka źródło",
    }
    text = lambda lang, i: " ".join(random.Random(i).choices(tongues[lang].split(), k=150))
    junk = [(9000 + i, " ".join(f"{j}#{j * (i + 7919)}" for j in range(120)), None) for i in range(5)]
    good = [(1000 * k + i, text(lang, i), lang) for k, lang in enumerate(tongues) for i in range(60 if lang == "en" else 30)]
    some = [(i, t, None if i % 10 == 0 or lang == "en" and i % 2 else lang) for i, t, lang in good]
    none = [(i, t, None) for i, t, lang in good if lang != "pl"]
    for rows in (some, none):
        found = by_id(quality.judge(spark.createDataFrame(rows + junk, "doc_id long, text string, lang string")))
        assert [i for i in found if found[i]["kept"] != (i < 9000)] == []


def test_url_rules_and_scores(spark):
    seen = [f"http://a{i}.example.com/de/news/{i}" for i in range(80)] + [f"http://b{i}.site.net/fr/casino/{i}" for i in range(80)]
    odd = [None, "no scheme", "http://WWW.Example.com/en/1?x", "http://example.com/en/2", "http://com", "http://a5.other.org/de/casino/5", "http://b5.other.org/fr/news/5"]
    df = spark.createDataFrame(list(enumerate([*odd, *seen])), "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(df).collect()}
    assert [found[i]["rule"] for i in range(6)] == [None, None, "www.example.com/en/", "example.com/en/", None, None]
    assert (found[0]["host"], found[2]["host"], found[2]["path"]) == ("", "www.example.com", "/en/1")
    assert (found[5]["verdict"], found[6]["verdict"]) == ("block", "allow")


def test_rules_do_not_spread_to_other_urls(spark):
    """Allowed and blocked URLs differ only in what the rules look at."""
    name = lambda i: f"http://{WORDS[i % 16]}{i}"
    seen = [f"{name(i)}.example.com/de/{i}" for i in range(300)] + [f"{name(i)}.example.net/fr/{i}" for i in range(300)]
    open_to_all = [f"{name(i)}.example.{end}/{lang}/{i}" for i in range(100) for end, lang in (("net", "en"), ("net", "de"), ("org", "fr"))]
    df = spark.createDataFrame(list(enumerate([*open_to_all, *seen])), "page_id long, url string")
    found = urls.judge_urls(df).where("rule IS NULL").groupBy("verdict").count().collect()
    assert sum(r["count"] for r in found) == 300
    assert sum(r["count"] for r in found if r["verdict"] == "block") <= 45


def test_chats_are_read_back(spark):
    said = ["</s>[INST] ok [/INST]", "<\\s>", "plain", "", None, "[\\\\INST]\n<s>"]
    rows = [(c, t, role, text, "x") for c, text in enumerate(said) for t, role in enumerate(("user", "assistant", "a:b\n<s>", None))]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    for r in chat.format_chats(df).withColumn("back", chat.parse(F.col("formatted"))).collect():
        text = said[r["conv_id"]] or ""
        assert [tuple(t) for t in r["back"]] == [("user", text), ("assistant", text), ("a:b\n<s>", text), ("", text)]


def test_packing_places_everything_once(docs, texts):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), "octet_length(text)", (256, 1024)).collect()
    placed = collections.defaultdict(list)
    for r in rows:
        assert r["used"] == sum(p["length"] for p in r["pieces"]) <= r["capacity"]
        assert r["capacity"] == 256 or r["used"] > 256
        for p in r["pieces"]:
            placed[p["doc_id"]].append((p["start"], p["length"]))
    for i, text in enumerate(texts):
        at = 0
        for start, length in sorted(placed[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode())


def test_toxicity_on_held_out_texts(spark, docs):
    insults = ["zorgling", "vrakpest", "drubnik"]  # invented
    texts, labels = [], []
    for i in range(600):
        words = prose(i, 150).split()
        if i % 3 == 0:
            words[i % 150] = insults[i // 3 % 3] + ("en" if i % 2 else "")
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.fit(texts[:450], np.array(labels[:450]))
    rows = spark.createDataFrame(list(enumerate(texts[450:])), "doc_id long, text string")
    found = by_id(toxicity.score(rows, model))
    assert np.mean([(found[i]["score"] >= 0.5) == bool(y) for i, y in enumerate(labels[450:])]) >= 0.95
    assert toxicity.score(docs, model).where("score BETWEEN 0 AND 1").count() == docs.count()
