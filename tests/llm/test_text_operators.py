"""Text operators against brute force on small tables with odd rows (all texts are made up)."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payrisk.llm import chats, fingerprints, lines, near_duplicates, packing, passages, sharding, url_rules
from payrisk.llm.decontamination import find_benchmark_text, remove_benchmark_text
from payrisk.llm.near_duplicates import CirculantMinHash, band_hashes, near_duplicate_groups
from payrisk.llm.quality import score_quality

DOCS = "doc_id bigint, text string, n_chars bigint, spans string, score string"


def documents(spark, texts):
    """Rows with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(k, t, len(t or ""), "x", "y") for k, t in texts], DOCS)


def words(seed, n, vocabulary=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(n)]


@pytest.mark.parametrize("block_chars", [1 << 20, 60])
def test_benchmark_windows_match_brute_force(spark, block_chars):
    items = [(k, " ".join(words(k, n, 3))) for k, n in enumerate([0, 2, 4, 7, 9])] + [(9, None)]
    texts = [(k, " ".join(words(100 + k, 12 * k, 4))) for k in range(8)] + [(8, None), (9, ""), (10, "W1, w1! É")]
    found = find_benchmark_text(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"),
                                window=4, block_chars=block_chars)
    got = {r.doc_id: r for r in found.collect()}
    for doc, text in texts:
        own = (text or "").lower().replace(",", "").replace("!", "").split()
        hit, held = set(), set()
        for item, other in items:
            w = (other or "").split()
            for s in range(max(1, len(w) - 3) if w else 0):
                part = w[s:s + 4]
                for at in range(len(own) - len(part) + 1):
                    if own[at:at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        held.add(str(item))
        row = got[doc]
        assert row.n_words == len(own) and row["items"] == sorted(held)
        assert {k for s in row.spans for k in range(s.first_word, s.end_word)} == hit


def test_benchmark_text_is_cut_out(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [(1, f"Before É. {item.upper()}! After"), (2, "clean text"), (3, None)])
    out = remove_benchmark_text(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: "Before É. \n! After", 2: "clean text", 3: None}


def test_unrelated_long_texts_share_no_band():
    pick = np.random.default_rng(5)
    sets = [np.sort(pick.integers(0, 1 << 63, 300_000, dtype=np.uint64)) for _ in range(12)]
    found = band_hashes(CirculantMinHash(112).signatures(sets), 4)
    assert len(np.unique(found)) == found.size


def test_near_duplicates_match_brute_force(spark):
    base = words(1, 60)
    texts = [(k, " ".join(base[:7 * (k % 3)] + ["new"] * (k % 3 > 0) + base[7 * (k % 3) + k % 2:])) for k in range(12)]
    texts += [(20, "a b"), (21, "A  b"), (22, "a c"), (23, ""), (24, None), (25, " "), (26, " ".join(words(5, 80)))]
    sets = {d: (lambda w: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())((t or "").lower().split())
            for d, t in texts}
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicate_groups(documents(spark, texts + texts[:2])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), root[d]) for d in sets}
    assert len(got) == len(sets)


def test_far_variants_of_one_text_are_not_compared_in_full(spark, monkeypatch):
    # Invented texts: each variant replaces a tenth of one text's words and has one near copy.
    base, texts = words(1, 200, 99999), []
    for k in range(120):
        changed = set(random.Random(k).sample(range(200), 20))
        own = [f"v{k}w{i}" if i in changed else w for i, w in enumerate(base)]
        texts += [(k, " ".join(own)), (1000 + k, " ".join([*own[:-1], "end"]))]
    compared, compare = [], near_duplicates.compare_pairs

    def counting(pairs, *others):
        compared.append(pairs.count())
        return compare(pairs, *others)

    monkeypatch.setattr(near_duplicates, "compare_pairs", counting)
    got = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d % 1000 for d, _ in texts}
    assert sum(compared) < 4 * len(texts)


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    assert near_duplicate_groups(none).isEmpty()
    assert lines.drop_repeated_lines(none).isEmpty()
    assert passages.shared_passages(none).isEmpty()
    assert score_quality(none, spark.createDataFrame([], "doc_id bigint, quality int")).isEmpty()
    assert find_benchmark_text(none, spark.createDataFrame([], "item_id bigint, text string")).isEmpty()


def test_repeated_lines_stay_only_in_the_last_document(spark):
    shared = "This line stands in several documents"
    texts = [(k, f"line of {k}\n {shared.upper()}\t\n{shared}\nshort") for k in range(5)] + [(7, None), (8, ""), (9, f"{shared}!")]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts), batches=5, fanout=2).collect()}
    assert [got[k].text for k in range(4)] == [f"line of {k}\nshort" for k in range(4)]
    assert got[4].text == texts[4][1] and got[9].text == f"{shared}!"
    assert (got[0].line_counts.total, got[0].line_counts.dropped) == (4, 2)
    assert got[7].text == got[8].text == "" and got[7].line_counts.total == 1


def test_shared_passages_are_found_and_clean_documents_are_not(spark):
    passage = words(1, 70, 9999)
    texts = [(k, " ".join(words(10 + k, 90, 9999) + passage + words(50 + k, 30 * k, 9999))) for k in range(6)]
    texts += [(10 + k, " ".join(words(200 + k, 300, 9999))) for k in range(6)] + [(30, None), (31, "short")]
    got = passages.shared_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(range(6))
    assert all(r.first_word <= 92 and r.end_word >= 158 for r in got)


def test_every_partner_that_shares_a_passage_is_found(spark):
    # Invented texts: 1 to 4 hold one passage, 3 and 4 also what follows it, 5 equals 2.
    same, rest = words(1, 60, 99999), words(2, 60, 99999)
    own = [words(10 + k, 30, 99999) for k in range(4)]
    texts = [own[0] + same, own[1] + same, own[2] + same + rest, own[3] + same + rest, own[1] + same]
    rows = passages.shared_passages(documents(spark, [(k, " ".join(t)) for k, t in enumerate(texts, 1)])).collect()
    different = {(x, y) for x in range(1, 5) for y in range(1, 5) if x != y}
    assert {(r.doc_id, r.other_doc) for r in rows} == different | {(2, 5)} | {(5, y) for y in range(1, 5)}
    assert max(r.end_word - r.first_word for r in rows if r.doc_id == 4) >= 120


def test_passages_made_of_frequent_lines_are_found_in_any_two_documents(spark):
    line = [words(k, 30, 99999) for k in range(6)]
    both = [line[i] + line[j] for i in range(6) for j in range(6) if i != j]
    texts = [(k, " ".join(words(1000 + k, 60, 99999) + both[min(k, 59 - k)] + words(2000 + k, 60, 99999))) for k in range(60)]
    got = {(r.doc_id, r.other_doc) for r in passages.shared_passages(documents(spark, texts)).collect()}
    assert got == {(k, 59 - k) for k in range(60)}


@pytest.mark.parametrize("before", [0, 20, 28, 35])
def test_a_copy_is_found_though_its_phrases_also_stand_before_it(before):
    pick = np.random.default_rng(before)
    passage, own, other = (pick.integers(0, 1 << 60, n).astype(np.uint64) for n in (60, 200, 200))
    a = np.concatenate((own[:100], passage, own[100:]))
    b = np.concatenate((other[:90], passage[30:40], other[90:90 + before], passage, other[150:]))
    (first, end), = passages.shared_segments(a, b, 46, 0.75)
    assert first <= 100 and end >= 160
    lines = np.concatenate((passage[40:], passage[:40], other[:before], passage))
    assert [(x <= 100, y >= 160) for x, y in passages.shared_segments(a, lines, 46, 0.75)] == [(True, True)]


def test_a_run_of_one_phrase_is_found_though_a_shorter_run_stands_before_it():
    own, other = (np.random.default_rng(k).integers(1, 1 << 60, 100).astype(np.uint64) for k in (1, 2))
    same = np.zeros(60, np.uint64)
    assert passages.shared_segments(np.concatenate((same[:10], own, same)), np.concatenate((other, same)), 46, 0.75) == [(110, 170)]


def test_compact_windows_match_their_definition():
    pick = np.random.default_rng(1)
    for _ in range(200):
        values = pick.integers(0, pick.choice([5, 1000]), int(pick.integers(0, 60))).astype(np.uint64)
        shortest, expected = int(pick.integers(1, 20)), []
        for c, v in enumerate(values):
            first = max([i + 1 for i in range(c) if values[i] <= v], default=0)
            last = min([i - 1 for i in range(c + 1, len(values)) if values[i] < v], default=len(values) - 1)
            if last - first + 1 >= shortest:
                expected.append((first, c, last))
        assert sorted(passages.compact_windows(values, shortest)) == sorted(expected)


def fewest_bins(sizes, capacity):
    reach = {(): 0}
    for size in sizes:
        after = defaultdict(lambda: 99)
        for bins, _ in reach.items():
            for k in range(len(bins) + 1):
                new = list(bins) + [0] * (k == len(bins))
                new[k] += size
                if new[k] <= capacity:
                    after[tuple(sorted(new))] = len(new)
        reach = after
    return min(map(len, reach))


def test_packing_needs_no_more_bins_than_brute_force():
    pick = random.Random(2)
    for _ in range(40):
        capacity = pick.randint(5, 20)
        sizes = [pick.randint(1, capacity) for _ in range(pick.randint(0, 7))]
        bins = packing.pack(sizes, capacity)
        assert sorted(s for b in bins for s in b) == sorted(sizes)
        assert all(sum(b) <= capacity for b in bins) and len(bins) == fewest_bins(sizes, capacity)


def test_winnowing_picks_the_rightmost_minimum_of_each_window(spark):
    texts = ["", "one", " ".join(words(3, 50)), "same " * 30]
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select(
        "text", fingerprints.word_runs(F.col("text")).alias("runs"), fingerprints.winnow(F.col("text")).alias("found")).collect()
    for r in rows:
        got = [(x >> 32, (1 << 32) - 1 - x % (1 << 32)) for x in r.found]
        if len(r.runs) >= 8:
            expected = {min((r.runs[i], -i) for i in range(s, s + 8)) for s in range(len(r.runs) - 7)}
            assert set(got) == {(h, -i) for h, i in expected}
        assert len(got) > 0 or not (r.text or "").strip()


def test_shards_fill_the_table_evenly_and_keep_most_slots():
    names = [f"s{k}" for k in range(10)]
    table = sharding.lookup_table(names, 997)
    assert max(map(table.count, range(10))) - min(map(table.count, range(10))) <= 1
    fewer = sharding.lookup_table(names[:-1], 997)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.25 * 997
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_stated_and_mined_url_rules(spark):
    urls = [f"https://a{k}.bad.net/es/{k}" for k in range(20)] + [f"http://A{k}.good.com/x{k}?q" for k in range(20)]
    urls += ["http://b.bad.org/es/5", None, "no scheme", "x://", "http://evilcom/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(k, True) for k in range(20)] + [(77, None)], "doc_id bigint, bad boolean")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels, {"com/": "allow", "net/es/": "block"}).collect()}
    assert (got[0].rule, got[0].verdict) == ("net/es/", "block") and (got[20].host, got[20].rule) == ("a0.good.com", "com/")
    assert (got[40].rule, got[40].verdict) == (None, "block")
    assert all((got[k].rule, got[k].verdict) == (None, "allow") for k in range(41, 45)) and got[41].host == ""


def test_url_rules_are_mined_from_labels_and_not_from_stated_rules(spark):
    urls = [f"https://a.net/es/{k}" for k in range(40)] + [f"https://spam.org/de/{k}.html?x" for k in range(40, 80)]
    urls += ["http://b.info/es/900", "http://spam.org/fr/901/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(k, k >= 40) for k in range(80)], "doc_id bigint, bad boolean")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labels, {"net/es/": "block"}).collect()}
    assert got[0] == "block" and got[80] == "allow" and got[81] == "block"
    unlabelled = url_rules.judge_urls(pages, labels.limit(0), {"net/es/": "block"})
    assert {r.page_id for r in unlabelled.collect() if r.verdict == "block"} == set(range(40))


def test_reply_tree_keeps_its_best_branch_and_reads_back(spark):
    said = r"a </turn> b <\/turn> <\\turn> \ " + "\n"
    rows = [(1, 1, None, "user", said, 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", said, 2.0),
            (1, 4, 3, "odd role>\n", None, None), (2, 1, 2, "user", "circle", 0.0), (2, 2, 1, "user", "circle", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id int, message_id bigint, parent_id bigint, role string, text string, score double")
    row, = chats.format_chats(messages).select("tree_id", chats.read_turns(F.col("formatted")).alias("turns"),
                                               chats.read_loss_text(F.col("formatted"), F.col("loss")).alias("loss")).collect()
    assert [tuple(t) for t in row.turns] == [("user", said), ("assistant", said), ("odd role>\n", "")]
    assert row.loss == said


def test_quality_rules_separate_held_out_documents(spark):
    texts = [(k, " ".join(words(k, 50)) if k % 3 else " ".join("&&&" + w.upper() for w in words(k, 50))) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(250, None), (999, 1)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(documents(spark, [*texts, (400, None), (401, "")]), labels).collect()}
    assert all((scores[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300)) and 0 <= scores[400] == scores[401] <= 1


def test_pieces_cover_each_document(spark):

    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = packing.pack_documents(documents(spark, [(1, " ".join(words(1, 900))), (2, None), (3, "hi")]), rank_file).collect()
    of = {d: sorted((r for r in rows if r.doc_id == d), key=lambda r: r.piece) for d in (1, 2, 3)}
    assert [r.start for r in of[1]] == [0, *np.cumsum([r.length for r in of[1]])[:-1]] and all(r.length == 1024 for r in of[1][1:])
    assert of[2][0].length == 1


def test_added_tokens_in_a_text_get_their_own_id(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>\n\n x", "a <|endoftext| > b", "  <|endoftext|>  "]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.token_pieces(documents(spark, list(enumerate(texts))), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    ids = [[*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_OF_TEXT] for t in texts]
    assert {r.doc_id: (r.length, r.ids_crc32) for r in rows} == {
        k: (len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for k, x in enumerate(ids)}
