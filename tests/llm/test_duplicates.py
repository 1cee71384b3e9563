"""Near copies, lines that many sites share, and benchmark passages against direct implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np

from ledgerflow.llm import decontamination, line_spread, near_duplicates
from ledgerflow.llm.components import connected_components
from tests.llm.conftest import document_table


def test_classes_join_near_copies_only(spark, odd_documents):
    documents = document_table(spark, odd_documents)
    found = Counter((r["doc_id"], r["class_id"]) for r in near_duplicates.duplicate_classes(documents).collect())
    classes = {1: 1, 2: 1, 3: 1, None: 1, 7: 7, 8: 7}  # by text; a missing text equals an empty one
    expected = Counter((i, 7 if not text else classes.get(i, i)) for i, text, _ in odd_documents)
    assert found == expected
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 4, 5, 6, 7, 9, 10, 11, 12, 13]
    assert near_duplicates.duplicate_classes(documents.limit(0)).count() == 0


def test_a_chain_of_copies_is_one_class(spark, prose):
    words, rows = prose(11, 300).split(), []
    for i in range(12):  # each differs a little from the one before, and the last a lot from the first
        words = words[:]
        words[i * 25 : i * 25 + 2] = ["new", str(i)]
        rows.append((i, " ".join(words), "a"))
    hashes = near_duplicates.WordHashes()
    bags = [near_duplicates.bag_of(text, hashes) for _, text, _ in rows]
    assert near_duplicates.similarity(bags[0], bags[-1]) < 0.8 < near_duplicates.similarity(bags[0], bags[1])
    assert {r["class_id"] for r in near_duplicates.duplicate_classes(document_table(spark, rows)).collect()} == {0}


def test_copies_are_found_among_pages_of_one_template(spark, prose):
    pick, template, rows = np.random.default_rng(4), prose(31, 300).split(), []

    def changed(words, n):
        words = words[:]
        for at in pick.choice(len(words), n, replace=False):
            words[at] = f"own{pick.integers(1 << 40)}"
        return words

    for i in range(300):  # pages are about 0.7 similar, and each of the first 120 has a closer copy
        page = changed(template, 5)
        rows += [(i, " ".join(page), "a"), *([(1000 + i, " ".join(changed(page, 6)), "b")] if i < 120 else [])]
    hashes = near_duplicates.WordHashes()
    bags = {i: near_duplicates.bag_of(text, hashes) for i, text, _ in rows}
    links = [(a, b) for a in bags for b in bags if a < b and near_duplicates.similarity(bags[a], bags[b]) >= 0.8]
    expected = {i: i for i in bags}
    for _ in links:
        before = dict(expected)
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
        if before == expected:
            break
    assert len(links) >= 40 and len(set(expected.values())) > 200
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(document_table(spark, rows)).collect()} == expected


def test_registers_estimate_weighted_similarity():
    pick = np.random.default_rng(3)
    keys = np.unique(pick.integers(0, 1 << 63, 300).astype(np.uint64))
    a, b = (keys, pick.integers(1, 9, len(keys))), (keys[40:], pick.integers(1, 9, len(keys) - 40))
    one, two = near_duplicates.signatures([a, b], 4000)
    assert abs((one == two).mean() - near_duplicates.similarity(a, b)) < 0.03
    assert np.isinf(near_duplicates.signatures([(keys[:0], keys[:0].astype(int))], 8)).all()


def test_components_equal_a_search(spark):
    pick = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in pick.integers(0, 60, (40, 2)) if a != b] + [(100 + i, 101 + i) for i in range(15)]
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((n, m) for n, m in least.items() if n != m)


def test_lines_go_that_enough_sites_have(spark):
    common, rare = "accept all of this", "only a few have this"
    rows = [(i, f"own text {i}\n {common}\t\n{rare if i < 9 else 'x'}\n", f"site{i}") for i in range(12)]
    rows += [(20, common, "site1"), (21, None, "site2"), (22, "", None), (None, common, None), (None, common, None)]
    documents = document_table(spark, rows)
    removed = Counter((r["doc_id"], r["n_lines"], r["n_removed"]) for r in line_spread.line_reports(documents).collect())
    expected = Counter((i, 4, int(i > 0)) for i in range(12)) + Counter([(20, 1, 1), (21, 0, 0), (22, 1, 0), (None, 1, 1), (None, 1, 1)])
    assert removed == expected
    left = {r["doc_id"]: r["text"] for r in line_spread.drop_boilerplate(documents).collect()}
    assert left[0] == rows[0][1] and left[5] == f"own text 5\n{rare}\n" and 20 not in left and None not in left
    assert line_spread.line_reports(documents.limit(0)).count() == 0


def test_benchmark_windows_equal_a_direct_search(spark, prose):
    passage = prose(21, 30)
    items = [(1, passage), (2, "Two words"), (3, None), (4, ""), (None, prose(22, 12)), (10, passage), (5, "to to to to to to to to to to to")]
    rows = [(1, f"{prose(23, 40)} {passage.upper().replace(' ', '--')}, {prose(24, 9)}"), (2, " ".join(passage.split()[3:14])), (3, " ".join(passage.split()[:9])),
            (4, "so two, WORDS here"), (5, None), (6, "to " * 10), (7, prose(22, 12)), (7, prose(22, 12)), (None, "two words"), (None, "clean text"), (8, prose(25, 60_000) + " " + passage)]
    documents = document_table(spark, [(i, text, "a") for i, text in rows])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter()
    for doc, text in rows:
        words, hit, names = decontamination.words_of(text), set(), set()
        for name, item in items:
            item = decontamination.words_of(item)
            for k in range(max(1, len(item) - 9) if item else 0):
                window = item[k : k + 10]
                for i in range(len(words) - len(window) + 1):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        names.add(name)
        expected[doc, len(words), len(hit), ",".join(sorted(str(n) for n in names if n is not None))] += 1
    found = decontamination.benchmark_hits(documents, benchmark).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], ",".join(r["items"])) for r in found) == expected
    assert all(sum(s["end"] - s["start"] for s in r["spans"]) == r["n_hit"] for r in found)
    # a clean row without an id stays, though another row without one goes
    assert {r["doc_id"] for r in decontamination.drop_contaminated(documents, benchmark).collect()} == {3, 5, None}
    assert not decontamination.benchmark_hits(documents, benchmark.limit(0)).filter("contaminated").count()


def test_repeated_words_counts_windows_exactly():
    from ledgerflow.llm.quality import repeated_words

    pick = np.random.default_rng(8)
    for _ in range(200):
        words = [str(w) for w in pick.integers(0, 4, pick.integers(0, 60))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(windows)
        assert repeated_words(words) == len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)})
