"""Lexical search, filter audit and balanced packing against brute force (all texts are made up)."""

import math
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from payrisk.llm import balanced_packing, filter_audit, queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def words(seed, n, vocabulary):
    pick = random.Random(seed)
    return " ".join(f"w{min(pick.randrange(vocabulary), pick.randrange(vocabulary))}" for _ in range(n))


def ranked_by_hand(texts, items, top):
    docs = [(d, Counter(TERM.findall((t or "").translate(LOWER)))) for d, t in texts]
    docs = [(d, c, sum(c.values())) for d, c in docs if c]
    total = sum(n for _, _, n in docs)
    df = Counter(t for _, c, _ in docs for t in c)
    out = []
    for item in {i for i, _ in items}:
        terms = {w for i, t in items if i == item for w in TERM.findall((t or "").translate(LOWER))}
        found = []
        for d, c, n in docs:
            m = 100 - 90 + (90 * n * len(docs)) // total
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms if t in c)
            if score > 0:
                found.append((-score, d))
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block_chars, top", [(1 << 20, 3), (300, 5)])
def test_ranked_documents_match_brute_force(spark, block_chars, top):
    texts = [(k, words(k, 3 + 7 * (k % 13), 90)) for k in range(150)]
    texts += [(200 + k, texts[5][1]) for k in range(6)] + [(300, None), (301, ""), (302, "É W1,w1! ñ_w2"), (303, "... --"), (304, words(9, 30_000, 200))]
    items = [(k, words(1000 + k, 4 + 20 * k, 120)) for k in range(6)] + [(6, "É"), (7, None), (8, "unheard"), (1, "w3 w4")]
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], "doc_id bigint, text string, score int, item_id string").repartition(3)
    got = ranked_search.rank_documents(docs, spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, doc_id int"),
                                       top=top, block_chars=block_chars)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == ranked_by_hand(texts, items, top)


def test_search_without_documents_or_queries_finds_nothing(spark):
    docs, items = "doc_id bigint, text string", "item_id bigint, text string"
    none, one = spark.createDataFrame([], docs), spark.createDataFrame([(1, "a b")], docs)
    assert ranked_search.rank_documents(none, spark.createDataFrame([(1, "a")], items)).isEmpty()
    assert ranked_search.rank_documents(one, spark.createDataFrame([], items)).isEmpty()


def audit_by_hand(docs, labels):
    failed, firsts = {}, {}
    for d, t, _ in docs:
        firsts[t or ""] = min(d, firsts.get(t or "", d))
    for d, t, _ in docs:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = [len(w) < 200, 100 * len(set(w)) < 50 * len(w), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 bool(re.search(r"[#$%&*|]", t)), firsts[t] < d]
        failed[d] = {f for f, bad in zip("ABCDE", fails) if bad}
    out = {}
    for part in {p or "" for _, _, p in docs}:
        own = [d for d, _, p in docs if (p or "") == part]
        credit = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in failed[d]}
                credit[f] += len(gone)
                row = [len(left - gone), len(gone), sum(f in failed[d] for d in own) - len(gone), sum(failed[d] == {f} for d in own),
                       sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
                left -= gone
                out[part, order, step] = row
        for (p, order, step), row in out.items():
            if p == part:
                row.append(credit[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_filter_audit_matches_running_the_filters_in_every_order(spark):
    kinds = [words(1, 250, 5000), words(2, 250, 40), words(3, 210, 5000).upper(), words(4, 230, 5000) + " #", "short", "",
             "Short & LOUD", words(5, 300, 30) + " $", "É x\x0by", words(6, 201, 9000) + "\n"]
    docs = [(k, kinds[k * k % len(kinds)] + (" v" * (k % 4 == 1)), ["en", "fr", None, ""][k % 7 % 4]) for k in range(60)]
    docs += [(90, None, "en"), (91, words(7, 20_000, 30_000), "solo")]
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 95, 3)}
    got = filter_audit.audit_filters(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, lang string, mask string, good int").repartition(4),
        spark.createDataFrame([(d, *v, "x") for d, v in labels.items()] * 2, "doc_id bigint, quality int, toxic int, text string"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert len(found) == got.count() == 600 * 3 + 600
    assert found == audit_by_hand(docs, labels)


def test_packed_outcomes_do_not_run_over(spark):
    packed = filter_audit.packed_outcomes(5)
    many = 10**15
    fields = filter_audit.unpack(sum(p * many for p in packed), 5)
    assert (fields == sum(filter_audit.unpack(p, 5) for p in packed) * many).all()
    assert (fields[..., :3].sum(axis=-1) <= 32 * many).all()


def test_audit_of_no_documents_is_empty(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], "doc_id bigint, text string, lang string"),
                                      spark.createDataFrame([(1, 1, 1)], "doc_id bigint, quality int, toxic int")).isEmpty()


def test_balanced_sequences_hold_every_token_once(spark, tokenizer_file):
    texts = [(k, words(k, 1 + 37 * (k % 17), 3000)) for k in range(120)]
    texts += [(200, None), (201, ""), (202, "É it's <|endoftext|>a\x1cb ΣΑΣ"), (203, words(1, 9000, 90)), (203, "again"), (204, "x" * 5000)]
    docs = spark.createDataFrame([(*t, 7, "x") for t in texts], "doc_id bigint, text string, start int, ids string")
    rows = balanced_packing.pack_balanced(docs, tokenizer_file, length=256, group_bytes=60_000).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    wanted = sorted((d, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,)) for d, t in texts)
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        by_doc.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted((d, sum((ids for _, ids in sorted(p)), ())) for (d, _), p in by_doc.items()) == wanted
    for (_, total), pieces in by_doc.items():
        ends = [s + len(ids) for s, ids in sorted(pieces)]
        assert [s for s, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == total
    for pieces in by_sequence.values():
        ends = [o + n for o, n in sorted(pieces)]
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 256
        assert ends[-1] & (ends[-1] - 1) == 0


def test_balancing_spreads_cost(spark):
    sizes = sorted((1 + random.Random(k).randrange(900) ** 2 // 900 for k in range(3000)), reverse=True)

    def spread(placed):
        cost = Counter()
        for _, _, n, sequence, _ in placed:
            cost[sequence] += balanced_packing.training_cost(n, 64)
        full = [cost[s] for s in range(sum(sizes) // 1024)]
        return np.std(full) / np.mean(full)

    def in_turn():
        at = 0
        for size in sizes:
            yield 0, 0, size, at // 1024, 0
            at += size

    assert spread(balanced_packing.balance(sizes, 1024, 64)) < spread(in_turn()) / 2


def test_packing_no_documents_gives_no_pieces(spark, tokenizer_file):
    assert balanced_packing.pack_balanced(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_file).isEmpty()


def test_queries_return_their_columns_for_every_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    pieces = queries.balanced_sequences(spark, folder)
    assert pieces.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    assert pieces.select("doc_id").distinct().count() == docs.count()
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    items = [tuple(r) for r in queries.table(spark, folder, "benchmark").select("item_id", "text").collect()]
    assert sorted(map(tuple, queries.documents_for_items(spark, folder).collect())) == ranked_by_hand(texts, items, 10)
    labels = {r.doc_id: (r.quality, r.toxic) for r in queries.table(spark, folder, "labels").collect()}
    parts = [tuple(r) for r in docs.select("doc_id", "text", "lang").collect()]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()} == audit_by_hand(parts, labels)
