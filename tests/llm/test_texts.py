"""Operators on texts, checked on small rows against plain Python or known answers. All texts are made up."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from aerostar.llm import bpe, linear, mixing, quality, sketches, toxicity
from aerostar.llm.boilerplate import without_boilerplate
from aerostar.llm.near_duplicates import near_duplicates, signatures, weighted
from aerostar.llm.personal_data import base_spans, personal_data

DOCS = "doc_id long, text string"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD_TEXTS = [None, "", "   ", "\n\n", "word", "ÄÖ ü\x00ß 日本 \x85 \u2003x", "a" * 50_000, "<|endoftext|> it's İΣ 2024!!", "😀 " * 500]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(9999)}" for _ in range(n))


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] if len(columns) != 1 else r[1] for r in df.select(df.columns[0], *columns).collect()}


def test_tokens_equal_the_library_for_odd_and_random_texts():
    ours, library = bpe.Encoder(VOCABULARY), Library.from_file(VOCABULARY)
    rng = random.Random(0)
    parts = ["th", "ing", "A", "é", "e\u0301", "ß", "İ", "Σ", "'LL", "'s", " ", "\x1c", "\u3000", "7", "½", "!", "日", "😀", "<|startoftext|>", "\n"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids, text[:80]
        assert ours.spell(np.array(ids, np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_streamed_words_equal_whole_words_and_lookahead_suffices():
    merges = bpe.Encoder(VOCABULARY).merges
    rng = random.Random(1)
    for letters in ("a", "ha", "thein", "abcdefghijklmnopqrstuvwxyz"):
        word = rng.choices(letters, k=8 * merges.lookahead)
        assert list(merges.stream(word)) == merges.merge(word)


def test_decoding_in_pieces_gives_the_text():
    encoder = bpe.Encoder(VOCABULARY)
    ids = encoder.encode("Hello wörld 日本 <|endoftext|> x")
    assert "".join(encoder.read([i] for i in ids)) == "hello wörld 日本 <|endoftext|> x"
    assert "".join(encoder.read([ids])) == "hello wörld 日本 <|endoftext|> x"


def test_token_columns_take_nulls_and_empty_tables(spark):
    tokens = bpe.Tokenizer(spark, VOCABULARY)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "two words")], DOCS).withColumn("ids", tokens.encode(F.col("text")))
    assert {r[0]: r[1] for r in df.select("doc_id", tokens.decode(F.col("ids"))).collect()} == {1: "", 2: "", 3: "two words"}
    assert df.limit(0).collect() == []


def test_fingerprints_estimate_containment(spark):
    whole = words(0, 20_000)
    half = " ".join(whole.split()[:10_000])
    df = spark.createDataFrame([(1, whole, half), (2, half, half), (3, whole, words(1, 500)), (4, None, ""), (5, "", "one")], "doc_id long, a string, b string")
    df = df.select("doc_id", sketches.fingerprint(F.col("a")).alias("a"), sketches.fingerprint(F.col("b")).alias("b"))
    near = {r[0]: r[1] for r in df.select("doc_id", sketches.likeness(F.col("a"), F.col("b"))).collect()}
    assert near[1] > 0.98 and near[2] == 1 and near[3] == 0 and near[4] == 1 and near[5] == 0


def test_short_passages_are_found_in_long_documents(spark):
    long = words(8, 5000).split()
    passages = [(size, " ".join(long[i * 90:i * 90 + size])) for i in range(50) for size in (10, 20, 30, 50)]
    df = spark.createDataFrame(passages, "size int, p string").select("size", sketches.fingerprint(F.col("p")).alias("p"))
    whole = spark.createDataFrame([(" ".join(long),)], "w string").select(sketches.fingerprint(F.col("w")).alias("w"))
    found = df.crossJoin(whole).select("size", sketches.likeness(F.col("p"), F.col("w"))).collect()
    assert {near for size, near in found if size > 10} == {1.0}
    # Six shingles all lie above the threshold in one of 64 cases.
    assert sum(near == 1.0 for size, near in found if size == 10) >= 45


def test_likeness_follows_the_true_containment(spark):
    rng, pairs = random.Random(9), []
    for i in range(200):
        a, other = words(2 * i, rng.randrange(100, 600)).split(), words(2 * i + 1, 2000).split()
        b = a[:rng.randrange(len(a) + 1)] + other[:rng.randrange(600, 2000)]
        pairs.append((i, " ".join(a), " ".join(b)))
    split = lambda text: {tuple(text.split()[j:j + 5]) for j in range(len(text.split()) - 4)}
    true = {i: len(split(a) & split(b)) / min(len(split(a)), len(split(b))) for i, a, b in pairs}
    df = spark.createDataFrame(pairs, "i int, a string, b string")
    near = df.select("i", sketches.likeness(sketches.fingerprint(F.col("a")), sketches.fingerprint(F.col("b")))).collect()
    assert max(abs(x - true[i]) for i, x in near) < 0.2 and sum(abs(x - true[i]) for i, x in near) / len(near) < 0.03


def test_different_tiny_texts_are_not_alike(spark):
    texts = [f"w{i}" for i in range(40)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(sketches.fingerprint(F.col("t")))
    assert len({r[0] for r in df.collect()}) == len(texts)


def test_merged_fingerprints_equal_that_of_the_whole(spark):
    left, right = words(2, 3000), words(3, 40)
    df = spark.createDataFrame([(left, right)], "a string, b string")
    both = df.select(sketches.merged(sketches.fingerprint(F.col("a")), sketches.fingerprint(F.col("b"))).alias("m"),
                     sketches.fingerprint(F.concat_ws(" ", "a", "b")).alias("w")).first()
    merged, whole = set(sketches.unpack(both["m"])), set(sketches.unpack(both["w"]))
    assert len(merged ^ whole) <= 4  # only shingles across the seam differ


def test_disguised_words_are_restored(spark):
    corpus = spark.createDataFrame([("the stupid idiot said the clown is a loser " * 50,)], "text string")
    letters = toxicity.count_trigrams(corpus, "text")
    df = spark.createDataFrame([(1, "an 1d10t and i d i o t"), (2, "cl0wn, l.o.s.e.r"), (3, "stuuupid"), (4, None), (5, "plain 2024 text")], DOCS)
    found = {r[0]: r[1] for r in df.select("doc_id", toxicity.restored(F.col("text"), letters)).collect()}
    assert found == {1: "an idiot and idiot", 2: "clown, loser", 3: "stupid", 4: "", 5: "plain 2024 text"}


def test_signs_and_long_runs_are_restored(spark):
    """The disguised insults are made up for the test."""
    corpus = spark.createDataFrame([("the stupid idiot said the clown is an ass and a loser " * 50,)], "text string")
    letters = toxicity.count_trigrams(corpus, "text")
    disguised = {"i d 1 o t": "idiot", "i.d.1.o.t": "idiot", "an a$$": "an ass", "stu" + "u" * 60 + "pid": "stupid",
                 " ".join("theclownsaidtheidiotisaloser"): "theclownsaidtheidiotisaloser", "1 3 4 5": "1 3 4 5", "1.3.4.5": "1.3.4.5"}
    df = spark.createDataFrame(list(enumerate(disguised)), DOCS)
    found = rows(df.select("doc_id", toxicity.restored(F.col("text"), letters).alias("plain")), "plain")
    assert [found[i].replace(" ", "") for i in range(len(disguised))] == [plain.replace(" ", "") for plain in disguised.values()]


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_classifiers_on_held_out_texts(spark, kind):
    rng = random.Random(4)
    mark = (lambda t: " ".join(w + "***" for w in t.split())) if kind == "quality" else (lambda t: t + " you blockhead " + t)
    texts = [(i, words(i, 30), 1) for i in range(300)]
    texts = [(i, mark(t) if i % 3 == 0 else t, int((i % 3 == 0) == (kind == "toxicity"))) for i, t, _ in texts]
    rng.shuffle(texts)
    df = spark.createDataFrame(texts, "id long, text string, label int")
    known, held = df.where("id < 200"), df.where("id >= 200").union(spark.createDataFrame([(999, None, -1)], df.schema))
    if kind == "quality":
        score = quality.score(F.col("text"), quality.fit(df, known), spark)
    else:
        letters = toxicity.count_trigrams(df, "text")
        score = toxicity.score(F.col("text"), toxicity.fit(df, known, letters), letters, spark)
    scored = held.select("label", score.alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in scored)
    right = [(r["s"] >= 0.5) == (r["label"] == 1) for r in scored if r["label"] >= 0]
    assert sum(right) >= 0.97 * len(right)


def test_features_of_few_texts_are_in_memory_at_once(spark):
    def features(texts):
        assert texts.nbytes < 1_100_000
        return quality.ngrams(texts)

    texts = spark.createDataFrame([(i, "word " * 20_000) for i in range(30)], DOCS).coalesce(1)  # 3 MB in one batch
    labels = texts.select(F.col("doc_id").alias("id"), (F.col("doc_id") % 2).alias("label"))
    weights = linear.fit(texts.select(F.col("doc_id").alias("id"), "text"), labels, features)
    assert texts.select(linear.score(F.col("text"), features, weights, spark).alias("score")).where("score between 0 and 1").count() == 30


def test_personal_data_equals_plain_patterns(spark):
    texts = [*ODD_TEXTS, "mail a.b@c.d_e@f.gh, x@y", "ip 1.2.3.4.5 256.1.1.1 0010.0.0.1", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
             "tel +1 (555) 555-1234. +12", "1 " * 5000, "é 9.9.9.9 " * 3]
    df = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = {r[0]: [(s["kind"], s["start"], s["end"]) for s in r[1]] for r in df.select("doc_id", base_spans(F.coalesce("text", F.lit("")))).collect()}
    digits = lambda s: re.sub("[^0-9]", "", s)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    for i, text in enumerate(t if t and "@" in t or t and re.search("[0-9]", t) else "" for t in texts):
        assert found[i] == [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])], texts[i][:60]


def test_surroundings_reveal_identifiers_without_a_fixed_form(spark):
    texts = [f"note {i} please write to user{i}@mail.example now" for i in range(12)] + ["please write to jo77(at)mail now", "we saw 12 birds"]
    found = rows(personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)), "spans")
    assert [(s["kind"], s["value"]) for s in found[12]] == [("email", "jo77(at)mail")]
    assert found[13] == [] and len(found[0]) == 1


def test_identifiers_at_the_start_and_after_many_rounds_are_found(spark):
    """All addresses are made up for the test."""
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    texts = ["jo77(at)mail wrote back today"] + [f"yesterday {name(i)} user{i}@mail.example wrote back" for i in range(12)]
    # Each group's surroundings are only sure once the value it shares with the group before is known.
    for k in range(6):
        values = [f"u{k}x{i}@mail.example" for i in range(18)] + [f"link{k}(at)mail"] + ([f"link{k - 1}(at)mail", f"rest{k}(at)mail"] if k else [])
        texts += [f"group {name(k)} {v} {name(100 * k + i)} {name(i)}z more" for i, v in enumerate(values)]
    found = rows(personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)), "spans")
    assert [s["value"] for s in found[0]] == ["jo77(at)mail"]
    assert all(len(spans) == 1 for spans in found.values())


def test_boilerplate_is_judged_by_site(spark):
    docs = [(i, f"menu\nown text {i}\n\nmenu", "a" if i < 10 else None) for i in range(20)] + [(20, "menu\nother", "b"), (21, None, "a"), (22, "", "a")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumn("lines", F.lit(1)).withColumn("site", F.lit("x"))
    found = without_boilerplate(df)
    assert found.columns == [*df.columns, "dropped_lines"]
    got = rows(found, "text", "dropped_lines")
    assert got[3] == ("own text 3\n", 2) and got[15] == ("own text 15\n", 2)
    assert got[20] == ("menu\nother", 0) and got[21] == (None, 0) and got[22] == ("", 0)
    assert without_boilerplate(df.limit(0)).count() == 0


def test_large_groups_of_copies_keep_a_full_text(spark):
    lines = [words(100 + i, 30) for i in range(6)]
    near = ["\n".join(["menu", *lines[:i % 6], f"{lines[i % 6]} changed{i}", *lines[i % 6 + 1:]]) for i in range(60)]
    exact = "\n".join(["menu", *(words(200 + i, 12) for i in range(6))])
    texts = [f"menu\n{words(i, 30)}" for i in range(40)] + near + [exact] * 100
    df = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    cleaned = without_boilerplate(df).drop("dropped_lines").localCheckpoint()
    kept = near_duplicates(cleaned).where("doc_id = component").join(cleaned, "doc_id").select("doc_id", "text").collect()
    assert all(r["text"] == texts[r["doc_id"]].removeprefix("menu\n") for r in kept if r["doc_id"] < 40)
    assert sum(r["text"] in near for r in kept) == 1
    assert [r["text"] for r in kept if r["doc_id"] >= 100] == [exact.removeprefix("menu\n")]


def test_mixing_meets_weights_and_hands_shortages_to_siblings(spark):
    docs = [(i, words(i, 20), "web", "en") for i in range(600)] + [(i, words(i, 20), "web", "de") for i in range(600, 620)] + [
        (i, words(i, 20), "book", None) for i in range(620, 900)]
    df = spark.createDataFrame(docs, "doc_id long, text string, kind string, lang string")
    levels = {"kind": "kind", "lang": "lang"}
    weights = {"kind": {"web": 0.5, "book": 0.5}, "lang": {"en": 0.5, "de": 0.5}}
    mixed = mixing.mix(df, levels, weights, budget=8000, max_epochs=2)
    tokens = {(r[0], r[1]): r[2] for r in mixed.groupBy("kind", "lang").agg(F.sum(mixing.tokens(F.col("text")))).collect()}
    # German has 400 words and may repeat them once; English takes over the rest of the web's 4000.
    assert tokens[("web", "de")] == 800 and abs(tokens[("web", "en")] - 3200) <= 20 and abs(tokens[("book", None)] - 4000) <= 20
    assert sorted(mixed.collect()) == sorted(mixing.mix(df, levels, weights, budget=8000, max_epochs=2).collect())
    everything = mixing.mix(df, levels, weights)
    assert everything.select("doc_id").distinct().count() == 900
    assert mixing.mix(df.limit(0), levels, weights).count() == 0


def test_mixing_without_a_budget_keeps_unlisted_values(spark):
    langs = ["en"] * 50 + ["de"] * 30 + [None] * 5 + ["pt"] * 3
    df = spark.createDataFrame([(i, words(i, 20), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    mixed = mixing.mix(df, {"lang": "lang"}, {"lang": {"en": 0.7, "de": 0.3}})
    assert mixed.where("epoch = 0").count() == len(langs)


def test_near_duplicates_equal_brute_force(spark):
    rng, docs = random.Random(5), []
    for group in range(12):
        base = words(group, 120).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(120)] = f"edit{rng.randrange(10**6)}"
            docs.append(" ".join(copy))
    docs += [docs[0]] * 5 + [None, "", "short", "short", "three short words"]
    sets = [(lambda w: {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else {()})((d or "").split()) for d in docs]
    root = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(sets):
            root[i] = min(root[j] for j, b in enumerate(sets) if len(a & b) >= 0.8 * len(a | b))
    found = rows(near_duplicates(spark.createDataFrame(list(enumerate(docs)), DOCS)), "component")
    assert [found[i] for i in range(len(docs))] == root
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_lines_repeated_in_one_copy_do_not_part_near_duplicates(spark):
    docs = []
    for i in range(60):
        text, line = words(i, 204), words(1000 + i, 36)
        docs += [text, " ".join([text] + [line] * 50)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, docs)]
    assert all(len(a & b) >= 0.8 * len(a | b) for a, b in zip(sets[::2], sets[1::2]))
    found = rows(near_duplicates(spark.createDataFrame(list(enumerate(docs)), DOCS)), "component")
    assert [found[i] for i in range(len(docs))] == [i - i % 2 for i in range(len(docs))]


def test_signatures_estimate_probability_jaccard():
    a, b = words(6, 400).split(), words(7, 100).split()
    hashes, counts, owner = weighted(pa.array([" ".join(a), " ".join(a[:300] + b)]))
    first, second = signatures(hashes, counts.astype(float), owner, 2, 2000)
    both, either = 296, 396 * 2 - 296
    assert abs((first == second).mean() - both / either) < 0.05
