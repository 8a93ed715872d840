"""Corpus operators on small invented rows, compared with plain brute-force versions.

All texts, pages and labels here are made up for the tests.
"""

import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import (
    context_mixing, curriculum, decontaminate, jaccard_join, language, page_text, quality,
    reply_threads, token_shards, vector_search,
)
from quire.llm.components import connected_components
from quire.llm.stored import stored

DOCS = "doc_id long, text string, lang string, source string, size int, score string"
WORDS = [a + b for a in "bcdfghklmnprst" for b in ("a", "e", "io", "un", "or")]


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, repeated rows, nulls, blanks, a very long text and clashing column names."""
    base = sentence(1, 60)
    texts = [(i, sentence(i + 10, 40)) for i in range(20)]
    texts += [(20, base), (21, base.upper()), (22, base + " extra"), (23, base.replace(" ", "\n ", 3)),
              (24, sentence(2, 30_000)), (25, None), (26, ""), (27, " \t\n"), (28, "one two"), (29, "One  two"),
              (30, "é ß"), (None, base), (0, sentence(10, 40))]
    rows = [(i, t, None if i == 3 else "xx", None if i == 5 else f"s{(i or 0) % 3}", 1, "?") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_near_duplicates_match_all_pairs(docs):
    found = rows_of(jaccard_join.near_duplicates(docs, width=3, percent=80), "doc_id", "n_shingles", "component_id")
    sets, group = {}, {}
    for r in docs.where("doc_id is not null").collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    for i in sorted(sets):
        group[i] = next((group[j] for j in sorted(group) if sets[i] and
                         100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])), i)
    want = [(r.doc_id, len(sets[20] if r.doc_id is None else sets[r.doc_id]), group.get(r.doc_id)) for r in docs.collect()]
    assert found == sorted(want, key=repr)


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = dict(rows_of(connected_components(spark.createDataFrame(links, "a long, b long")), "node", "component"))
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_contamination_marks_words_and_places(spark, docs):
    items = [("a", " ".join(sentence(12, 40).split()[5:20])), ("b", "ONE, two!"), ("b", "ONE, two!"), ("c", None), (None, "é ß")]
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"))
    hit = {r.doc_id: r for r in found.where("contaminated").collect()}
    assert {i: (r.n_hit, r.n_items) for i, r in hit.items()} == {2: (15, 1), 28: (2, 1), 29: (2, 1), 30: (2, 0)}
    text = sentence(12, 40)
    assert text[hit[2].spans[0].start:hit[2].spans[0].end] == items[0][1]
    none = decontaminate.find_contamination(docs, spark.createDataFrame([], "item_id string, text string"))
    assert none.where("contaminated").isEmpty() and none.count() == docs.count()
    blocks = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=4)
    assert rows_of(blocks, "doc_id", "n_hit", "items_sha256") == rows_of(found, "doc_id", "n_hit", "items_sha256")


def test_one_passage_under_different_ids(spark, docs):
    for item in ("first", "second"):  # workers keep what they built for the first search
        items = spark.createDataFrame([(item, sentence(12, 40))], "item_id string, text string")
        found = decontaminate.find_contamination(docs, items).where("contaminated").collect()
        assert [(r.doc_id, r["items"]) for r in found] == [(2, [item])]


def test_the_whole_article_around_its_longest_part():
    for outer in ("article", "main"):
        page = (f"<body><p>Log in</p><{outer}><h1>Title</h1><p>Let <math><mi>x</mi><annotation>\\x</annotation></math> be "
                f"it.</p><section><p>{'long text ' * 50}</p></section></{outer}><p>Imprint</p></body>")
        assert page_text.main_text(page) == "Title\nLet x be it.\n" + ("long text " * 50).strip()


def test_mix_meets_targets_and_repeats_at_most_three_times(spark, docs):
    mixed = curriculum.mix_sources(docs).select(F.col("row.source").alias("of"), "*").collect()
    assert len(mixed) == docs.count()
    for source in {r["of"] for r in mixed}:
        own = [r for r in mixed if r["of"] == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r["size"] for r in own)
    assert all(r.taken <= 3 * r["size"] and (r["size"] > 0 or r.turns == []) for r in mixed)
    assert all(0 <= t <= 1.0001 for r in mixed for t in r.turns)
    assert curriculum.mix_sources(docs.limit(0)).count() == 0


def test_limited_sources_pass_their_share_on(spark):
    sizes = spark.createDataFrame([("=a", 10), ("=b", 1000), ("=c", 500), ("", 0)], "source string, source_size long")
    target = dict(rows_of(curriculum.source_targets(sizes), "source", "target"))
    left = 1510 - 30
    assert target == pytest.approx({"=a": 30, "=b": left * 2 / 3, "=c": left / 3, "": 0})


def test_token_shards_read_back_exactly(docs, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = str(tmp_path / "shards")
    token_shards.write_token_shards(docs, out, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    found = sorted(token_shards.token_index(docs.sparkSession, out).collect(), key=lambda r: r.start)
    texts = {}
    for r in docs.collect():
        texts.setdefault(r.doc_id, []).append(r.text)
    assert [r.doc_id for r in found] == sorted((i for i, t in texts.items() for _ in t), key=lambda i: -1 if i is None else i)
    for r in found:
        ids = np.array([*tokenizer.encode(texts[r.doc_id][0] or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_tokens_follow_the_order_of_training(docs):
    mixed = corpus_pipeline.mix_to_target_weights(docs.sparkSession, docs.withColumn("n_chars", F.length("text")), "")
    want = [r.doc_id for r in mixed.collect()]
    index = corpus_pipeline.write_tokens(docs.sparkSession, stored(mixed, "mixed"), "")
    found = [r.doc_id for r in sorted(index.collect(), key=lambda r: r.start)]
    assert found == want and found != sorted(found, key=lambda i: -1 if i is None else i)


def test_special_tokens_in_a_text_keep_their_ids():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["One <|endoftext|> Two<|startoftext|>Three, <|endoftext|>.", "<|ENDOFTEXT|> <|EndOfText|>, A<|endoftext|>B. b", "B."]
    ids, sizes = token_shards.WordEncoder(path).encode(texts, 1)
    want = [[*Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_words_with_any_letters_and_marks_have_the_ids_of_plain_encoding():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = ["Stra\u00dfe", "\u0130", "a\u0130b", "\u03a3\u03c3\u03a3", "e\u0301t\u00e9", "\u1100\u1161", "\u0939\u093f\u0928\u094d\u0926\u0940", "don't", "x12",
             "\u201cq\u201d", "dogs"]
    texts = [None, "", " \n", *(f" {p}{mark}  {p.upper()}\u00a0{p}{mark}\t" for p in parts for mark in ("", ".", "?!", "'", ".'s", "\u201d."))]
    ids, sizes = token_shards.WordEncoder(path).encode(texts, 1)
    want = [[*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == want


def test_a_word_is_encoded_once_whatever_marks_follow_it(monkeypatch):
    encoder, seen = token_shards.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    encode = encoder._encode_words
    monkeypatch.setattr(encoder, "_encode_words", lambda words, *more: seen.extend(words) or encode(words, *more))
    encoder.encode(["Late, late; late?! (late) late"], 1)
    encoder.encode(["late... late:"], 1)
    assert seen.count("late") == 1 and not [w for w in seen if w.startswith("late") and w != "late"]


def test_grammar_expands_from_any_position():
    draw = np.random.default_rng(5)
    words = draw.integers(0, 90, (50, 7))
    tokens = np.concatenate([words[draw.integers(0, 50, 3000)].ravel(), np.zeros(999, int)]).astype(np.int32)
    symbols, left, right, lengths = token_shards.compress(tokens, 90)
    assert len(symbols) < len(tokens) / 3
    shard = {"first": 90} | {k: v.tobytes() for k, v in
                             dict(left=left, right=right, lengths=lengths, symbols=symbols).items()}
    for a, b in ((0, len(tokens)), (0, 1), (5000, 5003), (len(tokens) - 4, len(tokens)), (77, 9000)):
        assert (token_shards.read_tokens(shard, a, b) == tokens[a:b]).all()


def test_vectors_found_are_mostly_the_nearest(spark):
    x = np.random.default_rng(2).normal(size=(1500, 24)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[100:200] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (2004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0"), k=10).collect()
    near = x.astype(float) @ x.T.astype(float)
    np.fill_diagonal(near, -9)
    hits = sum(near[r.query_id, r.vec_id] >= np.sort(near[r.query_id])[-10] - 1e-6 for r in found)
    assert len(found) == 300 and hits >= 270
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 150] == list(range(100, 110))


@pytest.mark.parametrize("size", [15, 40])
def test_small_tables_give_every_neighbour(spark, size):
    x = np.random.default_rng(size).normal(size=(size, 24)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.where("vec_id < 2"), k=20).collect()
    near = x.astype(float) @ x.T.astype(float)
    for q in (0, 1):
        want = [i for i in np.argsort(-near[q]).tolist() if i != q][:20]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_language_of_unseen_texts(spark):
    kinds = {"aa": "kalo mira tuno sela ".split(), "bb": "schrig wolf knarz drump ".split()}
    text = lambda lang, i: " ".join(random.Random(f"{lang}{i}").choices(kinds[lang], k=9))
    learn = spark.createDataFrame([(lang, text(lang, i)) for lang in kinds for i in range(20)] + [(None, "x"), ("cc", None)],
                                  "lang string, text string")
    model = language.learn_languages(learn)
    assert model.names == ["aa", "bb"]
    found = model.predict([text("aa", 99), text("bb", 99), None, "", "12 !"])
    assert found["lang_pred"].tolist() == ["aa", "bb", "und", "und", "und"] and found["score"].between(0, 1).all()


def test_quality_follows_the_labels(spark):
    good = [(i, sentence(i, 50)) for i in range(60)]
    bad = [(100 + i, "BUY!! " * 20 + sentence(i, 5)) for i in range(30)]
    table = spark.createDataFrame(good + bad + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:40] + bad[:20]] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    model = quality.learn_quality(table, labels)
    score = dict(table.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect())
    assert all(score[i] >= 0.3 for i, _ in good) and all(score[i] < 0.3 for i, _ in bad)
    assert all(0 <= s <= 1 for s in score.values())
    assert quality.learn_quality(table, labels.limit(0)).score(["a"])[0] >= 0.3


def test_fitting_preferences_takes_little_memory():
    """The pairs drawn are many times the documents, so their features must not be held together."""
    x = np.random.default_rng(1).random((2000, 103))
    tracemalloc.start()
    model = quality.fit_preferences(x, x[:, 5] > 0.4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20 and model.weights.argmax() == 5


def test_text_probability_counts_words_of_training(docs):
    found = context_mixing.score_texts(docs.withColumn("held_out", F.col("doc_id").isin(4, 28))).collect()
    rows = [(r.doc_id, context_mixing.tokens(r.text)) for r in docs.collect()]
    times = Counter(w for i, words in rows if i not in (4, 28) for w in words)
    size = sum(times.values())

    def base(words):
        return sum(math.log10((times[w] + 1) / (size + len(times) + 1)) for w in words)
    assert {r.train_tokens for r in found} == {size} and all(r.score < 0 for r in found)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == sorted(
        (i or 0, len(words), sum(times[w] > 0 for w in words), round(base(words), 6)) for i, words in rows)
    empty = next(r for r in found if r.doc_id == 25)
    assert (empty.n_tokens, empty.n_known) == (1, 1)


def test_text_probability_depends_on_order_and_spelling(spark):
    # made-up sentences with a fixed order of words
    who, does, what = ("the cat", "the dog", "a bird", "my friend"), ("sees", "likes", "follows"), ("red apples", "old houses", "green fields")
    lines = [f"{a} {b} {c}" for a in who for b in does for c in what]
    rng = random.Random(3)
    rows = [(i, " and ".join(rng.choices(lines, k=12)), False) for i in range(300)]
    ordered = " and ".join(rng.choices(lines, k=40))
    shuffled = ordered.split()
    rng.shuffle(shuffled)
    rows += [(1000, ordered, True), (1001, " ".join(shuffled), True), (1002, "housed", True), (1003, "zqxjkv", True),
             (1004, "x" * 100_000, True), (1005, None, True)]
    score = {r.doc_id: r for r in context_mixing.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert score[1000].score > 0.7 * score[1001].score and score[1000].base_score == pytest.approx(score[1001].base_score)
    assert score[1000].score > score[1000].base_score
    assert score[1002].score > score[1003].score and score[1002].base_score == score[1003].base_score
    assert all(math.isfinite(r.score) and r.score < 0 for r in score.values())


def test_mixed_bits_are_a_probability():
    """The chances of all codes after one context add up to one."""
    rng = np.random.default_rng(5)
    mixer = context_mixing.BitMixer.untrained(8, rng.integers(0, 9, (3, 1 << 14, 2)).astype(np.float32))
    contexts = np.repeat(rng.integers(0, 2**63, (3, 1), np.uint64), 256, axis=1)
    mixer.learn(rng.integers(0, 256, 5000), np.resize(contexts, (3, 5000)))
    assert (10 ** mixer.log10(np.arange(256), contexts, np.arange(256))).sum() == pytest.approx(1)


def test_learning_codes_takes_little_longer_than_scoring_them():
    """Only the corrections that a batch has met are moved, not all of them for every bit."""
    rng = np.random.default_rng(5)
    mixer = context_mixing.BitMixer.untrained(12, rng.integers(0, 9, (4, 1 << 14, 2)).astype(np.float32))
    data, contexts = rng.integers(0, 1 << 12, 20_000), rng.integers(0, 2**63, (4, 20_000), np.uint64)

    def seconds(work):
        times = []
        for _ in range(4):
            start = time.process_time()
            work()
            times.append(time.process_time() - start)
        return min(times)
    assert seconds(lambda: mixer.learn(data, contexts)) < 9 * seconds(lambda: mixer.log10(data, contexts, np.arange(20_000)))


def test_main_text_of_a_host_comes_from_its_common_container(spark):
    def page(body, extra=""):
        return (f"<html><head><title>t</title><script>var a='<p>x</p>'</script></head><body><nav><a href=/>Home</a></nav>"
                f"<div class='post-{len(body)}'>{body}</div><div class=sidebar><p>{'links ' * 90}</p></div>{extra}"
                "<footer>(c)</footer></body></html>")
    long = "<h1>A &amp; B</h1><p>" + "word " * 40 + "<br>end<p>last&nbsp;one<form>Name <input></form><!-- no --></p>"
    rows = [(i, "https://a.example/x", page(long)) for i in range(3)]
    rows += [(3, "https://a.example/y", page("<p>Short.</p>", "<section><p>" + "other " * 50 + "</p></section>")),
             (4, None, page(long)), (5, "::", None), (6, "https://b.example", ""), (7, "https://b.example", "plain < text")]
    found = dict(rows_of(page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")),
                         "page_id", "text"))
    article = "A & B\n" + "word " * 40 + "end\nlast one"
    assert found == {0: article, 1: article, 2: article, 3: "Short.", 4: article, 5: "", 6: "", 7: "plain < text"}


@pytest.mark.parametrize("wrapper", [
    "form id=aspnetForm", "div class='layout has-sidebar'", "article class='post comments-open'", "form class=banner"])
def test_wrappers_of_a_whole_page_keep_its_text(wrapper):
    remarks = "<div id=comments><p>" + "I agree. " * 60 + "</p></div><div class='site-footer'><p>(c) us</p></div>"
    page = f"<body><{wrapper}><nav>Home</nav><div class=text><p>{'word ' * 40}</p></div>{remarks}</{wrapper.split()[0]}></body>"
    assert page_text.main_text(page) == ("word " * 40).strip()
    assert "agree" not in " ".join(b.text for b in page_text.read_blocks(page))


def test_replies_follow_what_they_quote(spark):
    # invented mail
    rows = [(1, 0, "a", "Hello all\nShall we meet?"), (1, 1, "b", "> Shall we  MEET?\nYes"), (1, 2, "c", "Other topic"),
            (1, 3, "a", ">> Shall we meet?\n> Yes\nGood"), (1, 4, "b", "> never said\nHm"), (2, 0, "a", None), (None, 1, "a", "x")]
    found = reply_threads.thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = [(r.conv_id, r.thread, r.turn, r.reply_to, r.depth, r.text) for r in found.collect()]
    assert got == [(None, 1, 1, None, 0, "x"), (1, 0, 0, None, 0, "Hello all\nShall we meet?"), (1, 0, 1, 0, 1, "Yes"),
                   (1, 0, 3, 1, 2, "Good"), (1, 2, 2, None, 0, "Other topic"), (1, 4, 4, None, 0, "Hm"), (2, 0, 0, None, 0, None)]


def test_a_repeated_line_leads_to_its_last_writer(spark):
    # invented mail; the message quoted directly by turn 8 is missing
    rows = [(1, 1, "Thanks"), (1, 2, "Lunch?"), (1, 5, "Thanks"), (1, 6, "> Thanks\nWelcome"), (1, 7, "Thanks"),
            (1, 8, "> > Lunch?\n> At noon\nGood"), (1, 2000, "> Thanks\n> > Lunch?\nLate")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit("a"))
    found = {r.turn: r.reply_to for r in reply_threads.thread_messages(table).collect()}
    assert found == {1: None, 2: None, 5: None, 6: 5, 7: None, 8: 2, 2000: 7}


def test_operators_take_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.near_duplicates(none).count() == 0
    assert context_mixing.score_texts(none.withColumn("held_out", F.lit(False))).count() == 0
    assert token_shards.tokenize_documents(none).count() == 0
    assert language.learn_languages(none).predict(["a"])["lang_pred"].tolist() == ["und"]
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(vectors, vectors).count() == 0


def test_every_training_word_tunes_the_mixer(spark):
    # made-up words
    words = spark.createDataFrame([(bytearray(f"word{i % 90}", "ascii"),) for i in range(300)], "word binary")
    mixer = context_mixing.fit_mixer(words, 8, len(context_mixing.ORDERS), 300)
    start = context_mixing.BitMixer.untrained(8, mixer.counts)
    assert abs(mixer.weights - start.weights).max() > 0.01
