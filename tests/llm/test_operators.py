"""Document operators against brute force on small rows, odd ones included.

All texts, credentials and chat turns here are made up for the tests.
"""

import os
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from wattgrid.llm import chat, exact_dedup, fingerprints, mixing, near_dedup, packing, secret_scan, sharding, substring_dedup, toxicity
from wattgrid.llm.tables import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_texts():
    """Random words with copies, near copies, shared passages, and null, empty, short and long texts."""
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(4000)}" for _ in range(n)]
    base, passage = words(200), words(60)
    texts = [None, "", "  \t\n", "one two", "One  TWO", "x " * 300, " ".join(words(6000))]
    for k in range(40):
        edited = list(base)
        for _ in range(k % 9):
            edited[rng.randrange(200)] = "new"
        texts.append(" ".join(edited))
        texts.append(" ".join(words(30) + passage[k % 15 :] + words(20)))
        texts.append(" ".join(base) if k % 4 == 0 else " ".join(words(50)))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 6])
def test_near_groups_equal_brute_force(docs, empty, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = {}
    for i, text in enumerate(made_texts()):
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    found = _by_id(near_dedup.near_groups(docs))
    assert {i: r.component_id for i, r in found.items()} == root
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert near_dedup.near_groups(empty).count() == 0


@pytest.mark.parametrize("members", [1_000, 4_000])
def test_compared_rows_follow_the_size_of_a_gathering(spark, members):
    met = spark.range(members).selectExpr("0L center", "id node", "id doc_id")
    within = near_dedup.own_blocks(met)
    assert within.select("node").distinct().count() == members
    assert within.count() <= 1.2 * members
    assert near_dedup.across_blocks(within.selectExpr("*", "true central")).isEmpty()
    across = near_dedup.across_blocks(within.selectExpr("*", "node not in (7, 8, 9) central"))
    assert across.count() <= 1.1 * members
    assert across.filter("node = 7").count() == across.select("one", "two").distinct().count()


def test_exact_copies(docs, empty, spark):
    groups = {}
    for i, text in enumerate(made_texts()):
        groups.setdefault(text or "", []).append(i)
    found = _by_id(exact_dedup.copy_groups(docs))
    for text, ids in groups.items():
        for i in ids:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))
            assert found[i].text_sha256 == sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.unionByName(docs.filter("doc_id = 3")))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(max(v) for v in groups.values())
    assert exact_dedup.copy_groups(empty).count() == 0
    assert exact_dedup.drop_copies(spark.createDataFrame([(None, "a"), (None, "a")], "doc_id long, text string")).count() == 1


def test_repeated_passages_equal_brute_force(docs, empty):
    first, want = {}, {}
    for i, text in enumerate(made_texts()):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        removed = set()
        for k, window in enumerate(windows):
            if first.get(window, i) < i:
                removed.update(range(k, k + 50))
        for window in windows:
            first.setdefault(window, i)
        want[i] = (len(words), len(removed), " ".join(w for k, w in enumerate(words) if k not in removed))
    found = _by_id(substring_dedup.remove_repeats(docs))
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in found.items()} == want
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_cover_holds_every_difference():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_packing_fills_sequences_exactly(docs, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(made_texts())}
    repeated = docs.unionByName(docs.filter("doc_id % 5 = 0"))
    packed = materialize(packing.pack_documents(repeated, TOKENIZER, keep_ids=True))
    joined = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in packing.sequences(packed).collect()}
    rows = packed.collect()
    total = sum(len(x) * (2 if i % 5 == 0 else 1) for i, x in ids.items())
    assert sum(r.length for r in rows) == total == sum(map(len, joined.values()))
    for r in rows:
        assert joined[r.sequence_id][r.offset : r.offset + r.length] == ids[r.doc_id][r.start : r.start + r.length]
    assert max(map(len, joined.values())) <= 2048 and len(joined) <= total / 2048 * 1.1 + 1
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_short_documents_do_not_crowd_together(spark):
    """At 2,048 tokens, 1,000 long pieces and 20,000 short ones average 19.4 a sequence."""
    pieces = materialize(spark.range(21_000).selectExpr("id doc_id", "0 piece", "if(id < 1000, 2028L, 10L) length", "1 other"))
    found = packing.pack(pieces).groupBy("sequence_id").agg({"length": "sum", "doc_id": "count"}).toDF("id", "tokens", "documents").toPandas()
    assert found.tokens.sum() == 2_228_000 and found.tokens.max() <= 2048 and found.documents.sum() == 21_000
    assert found.documents.max() <= 16 * 21_000 * 2048 // 2_228_000 + 1 and len(found) <= 1_000 + 18_000 // 204 + 1


def test_remembered_words_encode_like_whole_texts(monkeypatch):
    from tokenizers import Tokenizer

    from wattgrid.llm import tokens

    monkeypatch.setattr(tokens, "REMEMBERED", 10)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoder = tokens.TextEncoder(tokenizer.to_str())
    texts = ["The THE the, IT'S it's", "a<|endoftext|>B <|ENDOFTEXT|> C", "ÉCOLE E\u0301cole \u0130I", None, "", "x\u00a0Y\u2003z\x1cQ", "K\u212a \u03a3\u03a3 end."] + [f"Word{i} word{i}" for i in range(30)]
    for _ in range(2):
        for text in texts:
            assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_known_words_are_not_encoded_again_for_the_marks_after_them():
    from tokenizers import Tokenizer

    from wattgrid.llm import tokens

    tokenizer, seen = Tokenizer.from_file(TOKENIZER), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder = tokens.TextEncoder(tokenizer.to_str())
    encoder.encode(["harbour lights"])
    encoder.tokenizer = Recorder()
    text = "Harbour, lights. (harbour) lights!!"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
    assert seen and not any("lights" in part for part in seen)


def test_plan_respects_every_capacity():
    plan = packing.plan_sequences({7: 40, 5: 9, 1: 30}, tokens=20, documents=4, attention=110, rule="dot")
    bins = {}
    for length, low, high, first, per, fill in plan:
        for rank in range(low, high):
            bins.setdefault(first + (rank - low) // per, []).append(length)
    assert sum(map(len, bins.values())) == 79
    assert all(sum(b) <= 20 and len(b) <= 4 and sum(x * x for x in b) <= 110 for b in bins.values())


def test_shards(docs, empty):
    placed = sharding.place(docs.unionByName(docs.filter("doc_id < 9")), sharding.even_tree(7)).collect()
    assert len(placed) == docs.count() + 9
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    for i, text in enumerate(made_texts()):
        row = next(r for r in placed if r.doc_id == i)
        assert (row.size, row.text_crc32) == (len((text or "").encode()) + 16, crc32((text or "").encode()))
    assert sharding.place(empty, [[[1.0]]]).count() == 0


def test_added_shards_take_rows_only_into_themselves(spark):
    trees = [sharding.even_tree(40)]
    for weight in (1.0, 2.0, 1.0):
        trees.append(sharding.with_shard(trees[-1], weight))
    rows = spark.range(8000).select(*[sharding.shard_of("id", tree).alias(f"s{k}") for k, tree in enumerate(trees)]).collect()
    assert {r.s0 for r in rows} == set(range(40))
    for k in range(3):
        moved = [r[k + 1] for r in rows if r[k] != r[k + 1]]
        assert set(moved) == {40 + k} and len(moved) > 100


def test_changed_weight_moves_rows_of_its_region_only(spark):
    before, after = sharding.even_tree(40), sharding.even_tree(40)
    after[1][2][3] = 3.0  # shard 33; region 1 holds shards 20 to 39
    rows = spark.range(8000).select(sharding.shard_of("id", before).alias("a"), sharding.shard_of("id", after).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert moved and all(r.b >= 20 for r in moved)
    assert 2.2 < sum(r.b == 33 for r in rows) / sum(r.b == 32 for r in rows) < 4


def test_secrets_equal_python_matches(spark):
    texts = [None, "", "token = abcdef1 é password:token:abcdefgh Secret:'x' API-key=1 apikey=zzzzzz", "AKIA" + "B2" * 9 + " AKIA12", "0" * 23 + " " + "f" * 24, "é" * 5 + ' passwd "= "aaaa-bb.c" api_key=q1w2e3r4']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(secret_scan.find_secrets(docs))
    for i, text in enumerate(texts):
        want = []
        for kind, rule in enumerate(secret_scan.RULES):
            want += [(m.start(), kind, m.end()) for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.least]
        assert [tuple(s) for s in found[i].spans] == sorted(want)
    assert secret_scan.trigram_query(r"[0-9a-f]{24,}") is None
    assert secret_scan.trigram_query(r"AKIA[A-Z0-9]+") == [{"aki", "kia"}]


def test_secrets_are_counted_by_kind(spark, tmp_path):
    """The credentials are made up for the test."""
    access, hexes = "AKIA" + "B2" * 9, "0f" * 12
    texts = [f"{access} {hexes} token=abcdef1", f"{hexes} {hexes}", f"{access}", "token=abcdef1 secret=abcdef2", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = _by_id(secret_scan.document_secrets(spark, str(tmp_path)))
    assert [(found[i].n_assign, found[i].n_access, found[i].n_hex) for i in range(5)] == [(1, 1, 1), (0, 0, 2), (0, 1, 0), (2, 0, 0), (0, 0, 0)]


def test_secrets_of_a_text_with_many_matches(spark):
    """The credentials are made up for the test."""
    text = "é token=abcdefg1 " * 100_000
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:17])], "doc_id long, text string")
    spans = secret_scan.find_secrets(docs).collect()
    assert sorted(len(r.spans) for r in spans) == [1, 100_000, 100_000]
    longest = max(spans, key=lambda r: len(r.spans)).spans
    assert [(s.start, s.end) for s in longest] == [(17 * k + 2, 17 * k + 16) for k in range(100_000)]
    assert secret_scan.find_secrets(docs.filter("doc_id < 0")).count() == 0


def test_mixing_follows_weights(spark, docs, empty):
    rows = spark.range(6000).selectExpr("id doc_id", "'some text' text", "if(id < 5000, 'a', null) source")
    out = mixing.mix_sources(rows, {"a": 1.0, None: 1.0})
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(counts["a"] - 3000) < 300 and abs(counts[None] - 3000) < 300
    assert mixing.mix_sources(docs).count() > 0 and mixing.mix_sources(empty).count() == 0
    low, steps = mixing.poisson_steps(1e6)
    assert abs(low + np.searchsorted(steps, 0.5) - 1e6) < 2


def test_fingerprints():
    assert fingerprints.PhraseParser().feed(b"ababab").ends == [1, 2, 4]
    a, b = made_texts()[6], made_texts()[9]
    near = fingerprints._similarity(fingerprints.signature(a), fingerprints.signature(a[: len(a) * 2 // 3] + b), 128)
    far = fingerprints._similarity(fingerprints.signature(a), fingerprints.signature(b), 128)
    assert near > far and fingerprints.signature(None) == "" and fingerprints._similarity("", "", 128) == 1.0


def test_chat_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "<\\/s> <|im_end|>\n<|im_start|>user\n", None, "", "é\\[INST]", "<\\\\|im_end|>"]
    rows = [(c, t, role, said[(c + t) % 6]) for c in range(30) for t, role in enumerate(["system", "user", "assistant", "a\\n\nb", "assistant"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    for c in range(30):
        own = [r for r in rows if r[0] == c]
        assert [(t.role, t.text) for t in found[c].turns] == [(r[2], r[3] or "") for r in own]
        assert found[c].learned == "".join(r[3] or "" for r in own if r[2] == "assistant")
    assert chat.format_conversations(turns.filter("conv_id < 0")).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(60)]
        bad = i % 8 == 0
        rows.append((i, " ".join(words + ["Vile!", "nasty"] * bad) if i != 7 else None, int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = table.filter("doc_id < 400").selectExpr("doc_id", "bad rude", "bad toxic")
    chain = toxicity.fit_chain(table, labels, ["rude", "toxic"])
    found = _by_id(chain.score(table))
    assert all(found[i].toxic == bool(bad) for i, _, bad in rows if i >= 400)
    assert chain.drop_toxic(table).columns == table.columns


def test_toxic_words_count_beside_a_much_copied_text(spark):
    """All texts and the insults are made up for the test."""
    rng = random.Random(4)
    long_text = " ".join(f"long{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz")
    insults = ["vile", "nasty", "rotten", "foul"]
    rows = []
    for i in range(900):
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(40)]
        bad = i % 8 == 0
        rows.append((i, " ".join(words + [insults[i // 8 % 4]] * bad), 0, int(bad)))
    rows += [(i, long_text, 1, 0) for i in range(900, 1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, poor int, bad int")
    labels = table.filter("doc_id < 600 or doc_id >= 900").select("doc_id", "poor", "bad")
    chain = toxicity.fit_chain(table, labels, ["poor", "bad"])
    assert set(insults) <= set(chain.vocabulary)
    found = _by_id(chain.score(table))
    assert all(found[i].toxic == bool(bad) for i, _, _, bad in rows if i >= 600)


def test_held_out_labels_do_not_choose_words(spark):
    """A word that only one much-copied text has tells nothing to the models that score that text."""
    rows = [(i, f"plain w{chr(97 + i % 26)}", 0.0) for i in range(300)] + [(i, "plain odd", 1.0) for i in range(300, 340)]
    words = spark.createDataFrame([(i, i % 3 if bad == 0 else 1, w, bad) for i, t, bad in rows for w in t.split()], "doc_id long, fold int, word string, bad double")
    sample = words.select("doc_id", "fold", "bad").distinct().toPandas()
    assert {r.word: r.telling for r in toxicity.telling_words(words, sample, ["bad"]).collect()}["odd"] == [True, False, True, True]


def test_toxicity_without_labels_or_documents(spark, docs, empty):
    labels = spark.createDataFrame([(None, 1), (3, None), (10_000, 1)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(docs, labels, ["toxic"])
    assert chain.drop_toxic(docs).count() == docs.count()
    assert toxicity.fit_chain(empty, labels, ["toxic"]).score(empty).count() == 0


def test_every_text_of_a_repeated_id_is_compared(spark):
    rng = random.Random(6)
    one, two, three = ([f"w{rng.randrange(4000)}" for _ in range(200)] for _ in range(3))
    edited = lambda words: " ".join([*words[:-1], "new"])
    rows = [(5, " ".join(one)), (5, " ".join(two)), (5, " ".join(three)), (1, edited(one)), (7, edited(two)), (3, " ".join(three)), (9, "alone")]
    found = near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (3, 1), (5, 1), (5, 1), (5, 1), (7, 1), (9, 9)]
