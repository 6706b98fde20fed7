"""The n-gram join against a comparison of all pairs."""

import random

from marquee.llm import near_duplicates


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_links_equal_a_comparison_of_all_pairs(docs):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "two words"), (6, "other words")]
    for base in range(25):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([30, 120, 400]))]
        for copy in range(rng.choice([1, 2, 5])):
            changed = list(words)
            for _ in range(copy * len(words) // 150):
                changed[rng.randrange(len(words))] = "x"
            rows.append((100 + base * 10 + copy, " ".join(changed)))
    sets = {d: grams(t) for d, t in rows}
    text = dict(rows)
    near = {d: {e for e in sets if e != d and sets[d] and sets[e] and (
        len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e]))} for d in sets}
    got = {r.doc_id: r for r in near_duplicates.join_similar(docs(rows)).collect()}
    assert len(got) == len(rows)
    for d in sets:
        reach, todo = {d}, [d]
        while todo:
            new = near[todo.pop()] - reach
            reach |= new
            todo += new
        assert got[d].component_id == min(reach)
        assert got[d].kept == (d == min(reach))
        assert got[d].n_links == len({text[e] for e in near[d]} - {text[d]})


def test_rows_without_id_repeated_rows_and_empty_table(docs):
    rows = near_duplicates.join_similar(docs([(None, "a b"), (1, "a b"), (1, "a b")])).collect()
    assert sorted((r.doc_id or 0, r.kept) for r in rows) == [(0, True), (1, True), (1, True)]
    assert near_duplicates.join_similar(docs([])).count() == 0
