"""Operators on single documents against plain versions, round trips and held-out accuracy."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm import chat, language, packing, personal_data, quality, runs, toxicity
from shelfwatch.llm.sampling import chosen

# Made up for the test: odd texts, personal data and conversations.
ODD = [None, "", " ", "\n\n", "😀 é ß", "a" * 20_000, "9" * 20_000, "x " * 3000, "+1-2-3-4-5-6-7-8-9", "a@b.com_x@d.org"]


def test_quality_counts_match_a_plain_version():
    draw = random.Random(2)
    texts = ODD + [" ".join(draw.choices("a b c # d|e".split(), k=n)) + "\na b\na b\n" for n in range(0, 60, 3)]
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)
        )
        assert quality.text_counts(text) == expected, text


def test_a_host_of_failures_loses_its_other_documents(documents):
    good = " ".join(map(str, range(30)))
    rows = [(i, good if i % 10 == 0 else "short", None, "bad.example") for i in range(60)]
    rows += [(100 + i, good if i % 10 else "short", None, f"good{i % 4}.example") for i in range(80)] + [(999, good, None, None)]
    found = {r.doc_id: r for r in quality.judge_quality(documents(*rows)).collect()}
    assert not found[0].base_failed and not found[0].kept
    assert found[101].kept and found[999].kept and not found[100].kept


def test_languages_are_told_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = runs.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(documents):
    docs = documents(*enumerate(ODD)).withColumn("score", F.lit("mine"))
    taught = documents((1, "the cat sat on the mat " * 9, "en", None), (2, "der Hund und die Katze " * 9, "de", None), (3, "x", None, None))
    found = {r.doc_id: r for r in language.predict_language(docs, taught).collect()}
    assert len(found) == len(ODD)
    assert all(found[i].lang_pred == "und" and found[i].rejected and found[i].score == 0 for i in (0, 1, 2, 3, 6))
    assert found[4].lang_pred in ("en", "de")
    assert {r.lang_pred for r in language.predict_language(docs, taught.limit(0)).collect()} == {"und"}


def test_numerals_are_not_letters(documents):
    taught = documents((1, "the cat sat on the mat " * 9, "en", None))
    found = language.predict_language(documents((1, "² ½ Ⅷ ① 5 _"), (2, "²a")), taught).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == ["und", "en"]


def test_very_small_shares_stay_small(spark):
    rows = spark.range(10**7)
    assert rows.filter(chosen(F.xxhash64("id"), F.lit(1e-8))).count() <= 3
    assert abs(rows.filter(chosen(F.xxhash64("id"), F.lit(1e-3))).count() - 10**4) < 500


def test_small_hosts_that_differ_by_chance_are_kept(documents):
    draw = random.Random(7)
    good = " ".join(map(str, range(30)))
    rows = [(i, good if draw.random() > 0.3 else "short", None, f"host{i // 3}") for i in range(3000)] + [(None, good, None, "host1")]
    found = quality.judge_quality(documents(*rows).withColumn("kept", F.lit("mine"))).collect()
    assert len(found) == len(rows) and all(r.kept != r.base_failed for r in found)
    assert quality.judge_quality(documents(*rows).limit(0)).count() == 0


def test_scores_of_a_table(spark, documents):
    draw = random.Random(9)
    words = ["on", "the", "there", "thing", "station", "and", "relate", "under", "house", "onion"]
    text = lambda *extra: " ".join([*draw.choices(words, k=40), *extra])
    rows = [(i, text("zorkface") if i % 3 == 0 else text()) for i in range(600)] + [(900, None), (901, ""), (1, "on"), (None, "on")]  # made up
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(450)] + [(0, 1), (5, None), (900, 1)], "doc_id long, toxic int")
    docs = documents(*rows).withColumn("score", F.lit("mine"))
    found = toxicity.score_toxicity(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.predicted} == set(range(0, 600, 3))
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert not any(r.predicted for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())


def test_texts_between_two_languages_are_rejected(documents):
    cat, dog = "the cat sat on the mat ", "der Hund und die Katze "
    taught = documents((1, cat * 9, "en", None), (2, dog * 9, "de", None))
    docs = documents((1, "zyx wvu"), (2, "the cat sat on"), (3, "der Hund und"), (4, cat * 50), (5, "zyx wvu " * 300))
    found = {r.doc_id: r for r in language.predict_language(docs, taught).collect()}
    assert {i for i, r in found.items() if r.rejected} == {1, 5}
    assert [found[i].lang_pred for i in (2, 3, 4)] == ["en", "de", "en"]
    assert not any(r.rejected for r in language.predict_language(docs, taught.limit(1)).collect())


def test_chat_round_trip_and_mask():
    marks = ["<|im_end|>", "<|im_start|>assistant\nok", "<\\|", "<", "|", "\\", "\n", "", "a"]
    draw = random.Random(4)
    for _ in range(200):
        turns = [{"role": draw.choice(["user", "assistant", "a\n\\b"]), "text": "".join(draw.choices(marks, k=5))} for _ in range(4)]
        text, spans = chat.turn_spans(turns, chat.marked_turns)
        assert [chat.read_turn(text[a:b]) for a, b, _, _ in spans] == turns
        assert [chat.unescape(text[c:d]) for _, _, c, d in spans] == [t["text"] for t in turns]


def drops_earlier_texts(messages):
    return "".join(f"[{m['text'] if i == len(messages) - 1 else ''}]" for i, m in enumerate(messages))


def test_rewriting_templates_are_detected(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (2, 0, None, None), (2, None, "user", "first"), (None, 0, "user", "x")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert chat.turn_spans([{"role": "user", "text": "hi"}] * 2, drops_earlier_texts)[1] is None
    found = {r.conv_id: r for r in chat.format_conversations(talks).collect()}
    assert set(found) == {1, 2} and found[1].keeps_history
    assert [found[1].formatted[t.text_start : t.text_end] for t in found[1].turns if t.in_loss] == ["yo"]
    digests = {r.conv_id: r for r in chat.conversation_digests(talks).collect()}
    assert digests[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nyo\n").hexdigest()
    assert digests[2].turns_sha256 == hashlib.sha256(b"user\nfirst\n\n\n").hexdigest()


@pytest.mark.parametrize("file", [runs.TOKENIZER, "byte_bpe_50k.json"])
def test_packed_pieces_give_back_every_token(documents, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    texts = [*ODD, "Don't! É. <|endoftext|>. <|ENDOFTEXT|> x\x1cy ΑΣ e ́ ﬁ", "word " * 5000, "ALİ. ড়, क़."]
    pieces = packing.pack_documents(documents(*enumerate(texts)), path, longest=512).collect()
    tokenizer = Tokenizer.from_file(path)
    for n, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == n), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.length == len(p.ids) // 4 == 1 << p.bucket <= 512 for p in own)
    assert len({p.sequence_id for p in pieces}) == len(pieces)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_digit_fits(digits):
    return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(part) <= 255 for part in m[0].split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and check_digit_fits(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(text for _, _, text in sorted(found))


def test_definite_personal_data_matches_plain_patterns(documents):
    draw = random.Random(6)
    parts = ["a.b@c.de", "@", "+1 (988) 555-2485", "4111 1111 1111 1111", "1.2.3.4", "300.1.1.1", "-", " ", ".", "7", "+", "é😀", "x"]
    texts = [*ODD, *("".join(draw.choices(parts, k=8)) for _ in range(300))]
    found = personal_data.find_personal_data(documents(*enumerate(texts)))
    for r in found.select("doc_id", personal_data.spans_text(F.col("definite")).alias("spans")).collect():
        assert r.spans == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_masking_keeps_rows_and_other_text(documents):
    keys = [f"the token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" ends" for i in range(20)]
    docs = documents((1, "mail a@b.co now"), (1, "mail a@b.co now"), (2, None), *((10 + i, k) for i, k in enumerate(keys)))
    found = [(r.doc_id, r.text) for r in personal_data.mask_personal_data(docs.withColumn("spans", F.lit(7))).collect()]
    assert found.count((1, "mail <email> now")) == 2 and (2, None) in found
    assert found.count((10, 'the token = "<secret>" ends')) == 1


def test_keys_that_contain_a_card_number_are_masked_whole(documents):
    # Made up for the test: the digits of a test card within, and at the start of, hexadecimal keys.
    keys = ["ab12cd34e4111111111111111fa0b1c2d3e4f5a6", "4111111111111111fa0b1c2d3e4f5a6ab12cd34e"]
    keys += [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]
    docs = documents(*((i, f'the token = "{k}" ends') for i, k in enumerate(keys)), (99, "write to a1234567@b.co. Then"))
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert found[0] == 'the token = "<secret>" ends' and found[1] == 'the token = "<card>" ends'
    assert found[99] == "write to <email>. Then"


def test_short_passwords_names_and_streets_are_masked_by_their_context(documents):
    texts = {  # made up for the test
        "password: sunshine, then": "password: <password>, then",
        "set pwd=abc123.": "set pwd=<password>.",
        "My name is Anna Zorbel and": "My name is <name> and",
        "Dear Thomas, hello": "Dear <name>, hello",
        "she lives at 12 Blugwit Street now": "she lives at <street> now",
        "er wohnt in der Zorkstraße 5.": "er wohnt in der <street>.",
        "the key role of a card game": None,
        "monkey: 5a, key: 5, see page 7": None,
        "a password required by def f(key: str)": None,
        "Anna and the monkey went along the Road": None,
    }
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(*enumerate(texts))).collect()}
    assert found == {i: masked or text for i, (text, masked) in enumerate(texts.items())}


def test_long_texts_with_very_many_spans(documents):
    text = "".join(f"é{'long ' * (i % 90)} a{i}@b.org," for i in range(5000))  # made up
    found = personal_data.find_personal_data(documents((1, text)))
    assert found.select(personal_data.spans_text(F.col("definite"))).first()[0] == plain_spans(text)
    assert personal_data.mask_personal_data(documents((1, text))).first().text == re.sub(PLAIN["email"], "<email>", text)


def test_agreeing_labelers_are_trusted():
    votes = {(1, 1, 0, 0): 80, (-1, -1, 0, 0): 80, (1, 1, 1, 0): 10, (-1, -1, 1, 0): 10, (1, -1, 0, 0): 1}
    reliable = personal_data.estimate_reliabilities(votes)
    private = {v: 1 / (1 + math.exp(-personal_data.vote_odds(v, reliable))) for v in votes}
    assert private[1, 1, 0, 0] > 0.95 and private[-1, -1, 1, 0] < 0.05
    assert reliable[0] > 0.9 and reliable[2] < 0.8


def test_a_lone_labeler_cannot_confirm_itself():
    reliable = personal_data.estimate_reliabilities({(0, 1, 0, 0): 10**6, (1, 1, 0, 0): 10})
    assert personal_data.vote_odds((0, 1, 0, 0), reliable) < math.log(9)


def test_names_that_no_list_holds_are_found_by_their_context(documents):
    texts = {  # made up for the test
        "My name is Zorbela Quintwick and": "My name is <name> and",
        "ask Mr. Blugwit, please": "ask Mr. <name>, please",
        "an Frau Zorkmann.": "an Frau <name>.",
        "Dear Customer, a nice name. The dog": None,
        "Grand Zorbel Plaza": None,
    }
    found = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(*enumerate(texts))).collect()}
    assert found == {i: masked or text for i, (text, masked) in enumerate(texts.items())}


def test_a_string_found_for_two_reasons_is_reported_once(documents):
    keys = [f'the token = "{hashlib.sha1(str(i).encode()).hexdigest()}" ends' for i in range(20)]
    found = personal_data.find_personal_data(documents(*enumerate(keys)))
    assert {r[0] for r in found.select(personal_data.spans_text(F.col("spans"))).collect()} == {"secret:13:53"}


def test_toxic_documents_are_found_with_inserted_characters():
    draw = random.Random(8)
    words = ["on", "the", "there", "thing", "station", "and", "relate", "under", "house", "onion"]
    insults = ["zorkface", "blugwit"]  # made up

    def text(*extra):
        chosen = draw.choices(words, k=60) + list(extra)
        draw.shuffle(chosen)
        return " ".join(chosen)

    model = toxicity.train([text(draw.choice(insults)) for _ in range(150)], [text() for _ in range(300)])
    assert all(model.score(text(w)) >= 0.5 for w in (*insults, "zork-face", "blug_wit"))
    assert sum(model.score(text()) >= 0.5 for _ in range(100)) <= 2
    assert all(0 <= model.score(odd) <= 1 for odd in ODD)
    assert toxicity.train([], ["a"]).score("a") < 0.5


@pytest.mark.parametrize("n", [0, 1, 2047, 2048, 2049, 10_000])
def test_binary_pieces_are_gapless(n):
    pieces = packing.binary_pieces(n, 2048)
    assert [start for start, _ in pieces] == [sum(k for _, k in pieces[:i]) for i in range(len(pieces))]
    assert sum(k for _, k in pieces) == n
