"""Operators on texts against plain definitions, on small tables with odd rows."""

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from panelcast.llm import byte_bpe, chat, decontamination, language_model, near_duplicates, quality, repeats, resharding, secrets
from panelcast.llm.secrets import redact, scan_secrets

SCHEMA = "doc_id long, text string, lang string, shard string"
PROSE = " ".join(f"word{k * k % 97} and{k % 13}" for k in range(150))


@pytest.fixture(scope="module")
def docs(spark):
    changed = PROSE.replace("word4 ", "other ", 1)
    rows = [(1, PROSE), (2, changed), (2, changed), (3, None), (4, ""), (None, "two words"), (5, "é" * 300), (6, "a b c " * 200)]
    return spark.createDataFrame([(i, t, None, "x") for i, t in rows], SCHEMA)


def test_suffixes_come_in_order():
    draw = np.random.default_rng(1)
    for _ in range(20):
        parts = [bytes(draw.choice([97, 98], draw.integers(1, 30))) for _ in range(6)]
        data, ends = b"".join(parts), np.cumsum([len(p) for p in parts])
        order = repeats.sort_suffixes(data, ends).tolist()
        texts = [data[k:ends[np.searchsorted(ends, k, "right")]] for k in order]
        assert sorted(order) == list(range(len(data))) and texts == sorted(texts)


def test_removes_every_repeated_string(docs):
    rows = docs.collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    want = []
    for row, t in zip(rows, texts):
        gone = {j for k in range(len(t) - 199) if seen[t[k:k + 200]] > 1 for j in range(k, k + 200)}
        want.append((row.doc_id, len(t), bytes(b for k, b in enumerate(t) if k not in gone)))
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_groups_near_duplicates(docs):
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(1, 1), (2, 1), (2, 1), (3, 3), (4, 4), (None, None), (5, 5), (6, 6)], key=str)


def test_finds_edited_items(spark, docs):
    item = PROSE[40:240].replace("word", "wurd", 1).upper()
    items = spark.createDataFrame([(7, item), (8, None), (9, "not in there at all")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 7, 1), (2, 7, 1)}
    assert decontamination.drop_contaminated(docs, items).count() == 5


def least_edits(item, text):
    """Edit distance between the item and the part of the text that is nearest to it."""
    row = [0] * (len(text) + 1)
    for k, a in enumerate(item, 1):
        new = [k]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_every_edit_within_the_budget():
    draw = np.random.default_rng(8)

    def letters(n):
        return bytes(draw.choice(list(b"abcdefgh "), n).tolist())

    def edited(item, edits):
        for _ in range(edits):
            at, kind = int(draw.integers(len(item))), draw.integers(3)
            item = item[:at] + (b"" if kind == 0 else letters(1)) + item[at + (kind != 1):]
        return item

    items = [decontamination.plain(letters(n).decode()) for n in [5, 8, 12, *range(13, 28), 40, 95, 150] * 2]
    items = [(k, item) for k, item in enumerate(items) if item]
    texts = [(letters(60) + edited(item, int(draw.integers(0, len(item) // 10 + 2))) + letters(30)).decode() for _, item in items]
    found = decontamination.ItemFinder(items).find([*texts, None, ""])
    want = [{n: d for n, (_, item) in enumerate(items) if (d := least_edits(item, decontamination.plain(t))) <= int(len(item) * 0.08)}
            for t in texts]
    assert found == [*want, {}, {}] and sum(d > 0 for w in want for d in w.values()) > 5


def test_finds_an_item_with_one_long_word_replaced():
    item = b"which of the following rivers flows through the largest number of countries before it ends here"
    text = item.replace(b"largest", b"highest").decode()
    assert decontamination.ItemFinder([(1, item)]).find([text]) == [{0: 4}]


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "a</s>"), (1, 1, "assistant", r"<\s>[INST]"), (1, 2, "user", None), (2, 0, None, "x")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    loss = chat.trainable_text(examples.text, examples.loss_start, examples.loss_end)
    read = examples.select("conv_id", "example", chat.read_turns(examples.text).alias("turns"), loss.alias("loss")).collect()
    assert {(r.conv_id, r.example): (r.turns, r.loss) for r in read} == {
        (1, 1): (["user\na</s>", "assistant\n<\\s>[INST]"], "<\\s>[INST]"),
        (1, 2): (["user\na</s>", "assistant\n<\\s>[INST]", "user\n"], ""), (2, 0): (["\nx"], "")}


def test_summary_gathers_no_texts_of_earlier_examples(spark):
    # Made-up turns.
    turns = [(1, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(6)]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    summary = chat.summarise_examples(examples)
    gathered = re.findall(r"collect_list\(struct\((.*?)\)", summary._jdf.queryExecution().analyzed().toString())
    assert "loss" in gathered[0] and "text" not in gathered[0]
    row = summary.first()
    assert (row.n_turns, row.loss_chars) == (6, 18)
    assert row.formatted_chars == sum(len(r.text) for r in examples.collect())


def test_reports_weak_secrets_only_beside_their_complement(spark):
    # Made-up credentials.
    access, key = "AKIA" + "Q7" * 8, "abCD3" * 8
    texts = [f"é {access} then {key}", f"only {key}", "token: short password=longenough1", None]
    found = scan_secrets(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = {r.text: ([s.kind for s in r.secret_spans], r.clean)
           for r in found.withColumn("clean", redact(found.text, found.secret_spans)).collect()}
    assert got == {texts[0]: (["access", "key"], "é [access] then [key]"), texts[1]: ([], texts[1]),
                   texts[2]: (["assign"], "token: short [assign]"), None: ([], None)}


def test_secrets_equal_plain_expressions(spark):
    # Made-up credentials; the long value holds hundreds of finds of its own.
    draw = np.random.default_rng(5)
    access, key, site = "AKIA" + "Q7" * 8, "abCD3" * 8, "https://store.example"
    long_value = "password=" + ".".join(["0a1b" * 8] * 300)
    pieces = [access, key, site, "token: 'longenough1'", "0a1b" * 8, "é" * 150, "x" * 90, "passwd=short"]
    texts = [f"{long_value} {site} {key}", f"{site} {long_value}", None, "",
             *(" ".join(draw.choice(pieces, 12)) for _ in range(40))]
    patterns = {"assign": secrets.ASSIGN, "access": secrets.ACCESS, "hex": secrets.HEX, "key": secrets.KEY, "endpoint": secrets.ENDPOINT}
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "id int, text string, secret_spans string")
    found = scan_secrets(table, name="spans")
    assert found.columns == ["id", "text", "secret_spans", "spans"]
    for row in found.collect():
        parts = sorted((m.start(), number, kind, m.end()) for number, (kind, p) in enumerate(patterns.items())
                       for m in re.finditer(p, row.text or "") if kind != "assign" or len(m[1]) >= 8)
        helps = {"key": ("access",), "endpoint": ("access", "assign")}
        want = [p for p in parts if p[2] not in helps or any(
            o[2] in helps[p[2]] and o[0] - p[3] <= 200 and p[0] - o[3] <= 200 for o in parts)]
        assert [tuple(s) for s in row.spans] == want


def test_quality_counts_and_verdict(spark, docs):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    rows = quality.measure(docs, [0.0] * quality.BUCKETS).collect()
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.row.text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        assert r.n_words == len(words)
        assert r.n_repeat_words == len({j for k, w in enumerate(windows) if seen[w] > 1 for j in range(k, k + 8)})
    kept = quality.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and 1 in {r.doc_id for r in kept.collect()}


def test_unlabelled_texts_are_judged_like_labelled_ones(spark):
    # Made-up texts: 60 labelled good, 60 alike without a label, 20 labelled bad in other words.
    draw = np.random.default_rng(4)
    texts = [" ".join(("bad" if k >= 120 else "w") + str(x) for x in draw.integers(0, 200, 80)) for k in range(140)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(140) if not 60 <= k < 120], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good_documents(table, labels).collect()}
    assert len(kept & set(range(60, 120))) >= 57 and not kept & set(range(120, 140))


def test_encodes_like_the_usual_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    usual = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(path))
    for text in [PROSE, "", "  \n\t x", "!" * 500, "ñandú 東京 🙂's", None]:
        assert bpe.encode(text) == usual.encode_ordinary(text or "")
        assert bpe.decode(bpe.encode(text)).decode() == (text or "")


def test_trie_levels_find_what_they_hold():
    values = np.unique(np.random.default_rng(2).integers(0, 10**6, 5000)).astype(np.uint64)
    level = language_model.EliasFano(language_model.EliasFano.pack(values, 10**6, "x"), "x")
    asked = np.arange(10**6, dtype=np.uint64)
    assert (np.flatnonzero(level.find(asked) >= 0) == values).all()
    assert (level[np.arange(len(values))] == values).all()


def test_model_beats_word_frequencies(docs):
    rows = language_model.score_texts(docs.select("doc_id", "text"), docs).collect()
    assert len(rows) == 8 and all(r.n_known == r.n_tokens for r in rows)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


@pytest.mark.parametrize("run_tokens", [language_model.RUN_TOKENS, 100])  # a low one cuts the common words' runs
def test_scores_equal_a_plain_model_within_the_rounding(spark, run_tokens):
    draw = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in draw.zipf(1.4, 60) % 400) for _ in range(80)] + ["", "all new words", "w1 " * 3000]
    table = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string").repartition(5)
    scored = language_model.score_texts(table, table.filter("doc_id % 4 > 0"), run_tokens)
    assert scored.columns == ["doc_id", "score", "n_tokens", "n_known", "train_tokens", "base_score", "score_2"]
    got = {r.doc_id: r for r in scored.collect()}
    tokens = [[*t.split(), None] for t in texts]
    learned = [t for k, t in enumerate(tokens) if k % 4]
    n = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip([None, *t], t))
    left = {c: 0.75 * sum(p[0] == c for p in pairs) / n[c] for c in n}
    for k, t in enumerate(tokens):
        single = [(n[w] + 1) / (sum(n.values()) + len(n) + 1) for w in t]
        want = [max(pairs[c, w] - 0.75, 0) / max(n[c], 1) + left.get(c, 1) * p for c, w, p in zip([None, *t], t, single)]
        assert got[k].n_tokens == len(t) and got[k].n_known == sum(n[w] > 0 for w in t)
        assert got[k].base_score == pytest.approx(np.log10(single).sum(), rel=1e-9)
        assert abs(got[k].score_2 - np.log10(want).sum()) <= len(t) * language_model.STEP / 2 + 1e-9


def test_without_training_texts_all_tokens_are_new(spark, docs):
    rows = language_model.score_texts(docs.select("doc_id", "text"), docs.limit(0)).collect()
    assert len(rows) == 8 and all((r.n_known, r.train_tokens, r.base_score, r.score) == (0, 0, 0, 0) for r in rows)


def test_moves_the_fewest_bytes():
    flow = resharding.min_cost_flow([70, 20, 10], [34, 33, 33])
    assert {k: v for k, v in flow.items() if k[0] == k[1]} == {(0, 0): 34, (1, 1): 20, (2, 2): 10}
    assert sum(flow.values()) == 100


def test_resharding_keeps_every_row(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/in")
    out = resharding.reshard(spark, f"{tmp_path}/in", f"{tmp_path}/out", 3)
    assert out.count() == 8 and {"shard", "shard_2", "slot"} <= set(out.columns)
    for shard, slots in out.toPandas().groupby("shard_2")["slot"]:
        assert sorted(slots) == list(range(len(slots))), shard


def test_resharding_keeps_columns_named_like_its_own(spark, tmp_path):
    names = ["first", "last", "to_shard", "first_slot", "run_file"]
    rows = [(k, "x" * (k % 7), *(f"{n}{k}" for n in names)) for k in range(50)]
    spark.createDataFrame(rows, ["doc_id", "text", *names]).repartition(4).write.parquet(f"{tmp_path}/in")
    out = resharding.reshard(spark, f"{tmp_path}/in", f"{tmp_path}/out", 3)
    assert sorted(tuple(r) for r in out.select("doc_id", "text", *names).collect()) == rows


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontamination.contaminated(none, items).count() == 0
    assert language_model.score_texts(none.select("doc_id", "text"), none).count() == 0


def test_labels_that_no_limit_parts(spark):
    scores = spark.createDataFrame([(k, False, 0.5) for k in range(3)], "doc_id long, base_failed boolean, language_score double")
    judged = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, good int")
    assert quality.language_limit(scores, judged) == float("-inf")


def test_bands_follow_the_threshold():
    for percent, rows in ((80, 5), (85, 6), (95, 12)):
        assert near_duplicates.band_rows(percent) == rows


def test_keeps_other_texts_with_the_same_id(spark):
    other = " ".join(f"other{k}" for k in range(60))
    rows = [(1, PROSE), (2, PROSE), (2, other), (2, other), (None, PROSE), (3, None), (3, None)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    kept = sorted(((r.doc_id, r.text) for r in near_duplicates.keep_one_of_each(table).collect()), key=str)
    assert kept == sorted([(1, PROSE), (2, other), (3, None)], key=str)
