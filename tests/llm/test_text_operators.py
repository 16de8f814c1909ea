"""Text operators against brute force, on small tables with odd rows. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, near_duplicates, personal_data, repeated_lines, repeated_passages
from ledgerloom.llm import textvec as tv

SCHEMA = "doc_id long, text string, hash string, start int, n_words int"  # the last three clash with inner names


def low(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgé") for _ in range(draw.randint(2, 7))) for _ in range(300)]
    make = lambda n: " ".join(draw.choice(words) for _ in range(n))
    base = [make(draw.randint(30, 120)) for _ in range(12)]
    out = [None, "", " \n ", "one", "One two", make(9000), "ab " * 400, *base, *base[:4]]
    for text in base * 2:
        own = text.split(" ")
        for _ in range(draw.randint(1, 8)):
            own[draw.randrange(len(own))] = draw.choice(words)
        out.append(" ".join(own))
    passage = "\n".join(make(12) for _ in range(5))
    out += [make(20) + "\n" + passage + "\n" + make(20) for _ in range(4)]
    return out


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "x", 1, 2) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows + [rows[8]], SCHEMA).repartition(3)  # one row is repeated


def test_near_duplicates_equal_brute_force(documents):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents, 2).collect()}
    sets = {}
    for i, text in enumerate(texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
        sets[i] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def passages_left(own):
    """(bytes, bytes removed, bytes kept) of every text."""
    seen, out = set(), {}
    for i, text in enumerate(own):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        out[i] = len(data), sum(gone), bytes(c for c, g in zip(data, gone, strict=True) if not g)
    return out


def test_repeated_passages_equal_brute_force(documents):
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_passages.without_repeated_passages(documents, 100).collect()}
    assert got == passages_left(texts())


def test_windows_around_a_common_phrase_do_not_meet_in_one_task(spark, monkeypatch):
    merge, most = repeated_passages._merge, 300

    def bounded(length):
        def run(batches):
            held = {}
            for batch in batches:
                for key, n in zip(batch.column("key").to_pylist(), batch.column("n").to_pylist(), strict=True):
                    held[key] = held.get(key, 0) + n
                    assert held[key] <= most
                yield from merge(length)(iter([batch]))

        return run

    monkeypatch.setattr(repeated_passages, "_merge", bounded)
    monkeypatch.setattr(repeated_passages, "CROWDED", most, raising=False)
    monkeypatch.setattr(repeated_passages.tv, "CHUNK_BYTES", 2000)
    draw = random.Random(3)
    make = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    phrase, again = make(70), make(60)
    own = [make(90) + (again if i % 9 == 0 else "") + phrase + make(90) for i in range(90)]
    table = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string").repartition(6)
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_passages.without_repeated_passages(table).collect()}
    assert got == passages_left(own)


def test_tables_between_the_steps_hold_less_than_the_texts(spark, monkeypatch):
    written, write = [], repeated_passages.materialize

    def kept(df, label):
        written.append(write(df, label))
        return written[-1]

    monkeypatch.setattr(repeated_passages, "materialize", kept)
    draw = random.Random(5)
    own = ["".join(draw.choice("abcdefgh ") for _ in range(3000)) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(own + own)), "doc_id long, text string").repartition(4)
    removed = repeated_passages.without_repeated_passages(table).agg(F.sum("n_removed")).first()[0]
    sizes = [t.agg(F.sum(F.length("bytes"))).first()[0] or 0 for t in written if "bytes" in t.columns]
    assert removed == 20 * 3000 and sum(sizes) < 2 * 20 * 3000


def test_decontamination_equals_brute_force(spark, documents):
    own = texts()
    items = [(1, " ".join(own[7].split()[3:20])), (2, "ONE"), (3, None), (4, "..."), (5, own[8]), (5, own[8]), (None, own[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contaminated_documents(documents, benchmark).collect()}
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(text))
    for i, text in enumerate(own):
        words, hit, found = find(text), set(), set()
        for item, phrase in items:
            sought = find(phrase)
            size = min(10, len(sought))
            for a in range(len(sought) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == sought[a : a + size]:
                        hit.update(range(b, b + size))
                        found.update({str(item)} if item else ())
        assert got[i] == (len(words), len(hit), sorted(found)), i
    none = decontamination.without_contaminated(documents, benchmark.limit(0))
    assert none.columns == documents.columns and none.count() == documents.count()


def test_repeated_lines_keep_the_first_copy(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\n b \n\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "q\nr\nq\nr\nq\nr")]
    out = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.text for r in out.collect()}
    assert got == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc", 4: None, 5: "", 6: "q\nr"}


def test_repeated_lines_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines.tv, "CHUNK_BYTES", 300)
    draw = random.Random(8)
    lines = ["return a b", "return a\tb", "return a  b", " return a b ", "\treturn a b\r", "", " \t", "x", "é", "x y"]
    rows = [(i, "\n".join(draw.choices(lines, k=draw.randint(0, 14)))) for i in range(120)]
    seen, expected = set(), {}
    for i, text in rows:
        own = text.split("\n")
        inked = [(n, line.strip(" \t\r")) for n, line in enumerate(own) if line.strip(" \t\r")]
        gone = set()
        for three in zip(inked, inked[1:], inked[2:], strict=False):
            words = tuple(line for _, line in three)
            if words in seen:
                gone.update(range(three[0][0], three[2][0] + 1))
            seen.add(words)
        expected[i] = "\n".join(line for n, line in enumerate(own) if n not in gone)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, first int, hash string").repartition(4)
    assert {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(table).collect()} == expected


def test_personal_data_is_found_and_disclosing_words_go(spark):
    rows = [(i, f"word{i} the Zanzibar desk writes to ann@mail.example today") for i in range(6)]  # made-up address
    rows += [(10 + i, "the desk writes today and the word is out") for i in range(40)]
    rows += [(90, None), (91, "1.2.3.256 10.0.0.1 +1 (555) 010-9999 4111 1111 1111 1111 4111 1111 1111 1112")]  # test numbers
    found = {r.doc_id: r for r in personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "Zanzibar" not in found[0].text and "[EMAIL]" in found[0].text and "desk" in found[0].text
    assert found[10].text == rows[6][1] and found[90].text == ""
    assert [s.kind for s in found[91].entities][:1] == ["ip"] and found[91].entities[0].value == "10.0.0.1"


def test_words_disclose_an_entity_of_a_single_document(spark):
    once = "the Zanzibar desk writes to ann@mail.example today"  # made-up address
    rows = [(1, once), (2, once)] + [(10 + i, f"the desk writes to nobody today {i}") for i in range(40)]
    found = {r.doc_id: r.text for r in personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == found[2] == "the  desk writes to [EMAIL] today" and found[10] == rows[2][1]


def test_disclosing_words_go_wherever_they_stand(spark):
    plain = "the desk writes to nobody today and the word is out " * 4
    text = f"Li Zanzibar 王伟 {plain}mail ann@mail.example {plain}room 4711 Ann"  # made-up names and address
    rows = [(1, text)] + [(10 + i, plain + "room mail") for i in range(40)]
    found = {r.doc_id: r for r in personal_data.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].text.split() == f"{plain}mail [EMAIL] {plain}room".split() and found[10].text == rows[1][1]
    assert [s.value for s in found[1].spans if s.kind == "term"] == ["Li", "Zanzibar", "王伟", "4711", "Ann"]


def test_empty_tables_give_empty_results(spark, documents):
    empty = documents.where(F.lit(False))
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert repeated_passages.without_repeated_passages(empty).count() == 0
    assert repeated_lines.without_repeated_lines(empty).count() == 0
    assert personal_data.without_personal_data(empty).count() == 0


def test_only_keys_of_different_passages_are_merged(spark):
    many = repeated_passages.CROWDED
    rows = [(1, 10, 5), (1, 10, 5), (2, 20, 5), (2, 21, 5), (3, 30, many), (3, 31, 1), (4, 40, many + 1)]
    shared = repeated_passages._shared_keys(spark.createDataFrame(rows, "key long, passage long, n long"))
    assert sorted(tuple(r) for r in shared.collect()) == [(2, False), (3, True)]


def test_long_texts_reach_a_task_in_small_batches(spark):
    rows = spark.range(0, 300, numPartitions=1).select(F.repeat(F.lit("made up "), 12_500).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes]})

    found = tv.map_texts(rows, sizes, "n long, size long").agg(F.sum("n").alias("n"), F.max("size").alias("size")).first()
    assert found["n"] == 300 and found["size"] < 5_000_000
