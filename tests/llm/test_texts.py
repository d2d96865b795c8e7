import random
import re

from pyspark.sql import functions as F

from carelake.llm import chat, language_id, merkle, personal_data
from carelake.llm.documents import read_documents


def test_personal_data_matches_plain_patterns():
    draw = random.Random(1)
    parts = ["1", "25", "0", "4111111111111111", ".", ".", "@", "@", "a", "b.c", " ", "-", "+", "(", ")", "é", "_", "%", "300"]
    digits = lambda t: re.sub(r"\D", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(x) <= 255 for x in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 12 <= len(digits(t)) <= 19 and personal_data.luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    for _ in range(10_000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 25)))
        want = {(*m.span(), kind) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])}
        assert {s[:3] for s in personal_data.find(text) if s[2] in rules} == want


def test_masking_and_scores():
    # Made-up account, address and key.
    text = "IBAN GB82 WEST 1234 5698 7654 32, mail to a.b@example.org; token = 9b0b3c6a43eb78aa99cb."
    assert personal_data.masked(text) == "IBAN [IBAN], mail to [EMAIL]; token = [SECRET]"
    assert personal_data.find(text)[0][3] > personal_data.find(text[5:])[0][3]
    assert personal_data.find("GB82 WEST 1234 5698 7654 33") == []


def test_accounts_end_where_other_words_begin():
    # Made-up accounts.
    one, two = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    for text in ("{} Please pay", "{} BIC NWBKGB2L", "{} 17 May", "AB12 3456 7890 1234 {} now", "{}"):
        found = [text.format(one)[a:b] for a, b, kind, _ in personal_data.find(text.format(one)) if kind == "iban"]
        assert found == [one]
    assert personal_data.masked(f"{one} {two} {one}") == "[IBAN] [IBAN] [IBAN]"
    assert list(personal_data.accounts(one + "x")) == []


def test_accounts_have_the_length_of_their_country():
    # Made up: the check digits fit the first 20 characters, which is no length of a British account.
    rest = "WEST12345698765432"[:16]
    check = next(f"{n:02}" for n in range(2, 99) if personal_data.mod_97(f"GB{n:02}{rest}"))
    assert list(personal_data.accounts(f"GB{check}{rest} now")) == []


def test_words_nearby_decide_what_is_masked():
    # Made-up numbers that pass the check of card numbers, and addresses that may be versions.
    for text in ("Release 10.4.2.1 is out", "ISBN 4111111111111111", "Row 0000000000000000"):
        assert len(personal_data.find(text)) == 1 and personal_data.masked(text) == text
    assert personal_data.masked("Log in at 10.4.2.1") == "Log in at [IP]"
    assert personal_data.masked("Paid with 4111111111111111") == "Paid with [CARD]"
    assert personal_data.masked("My credit card: 0000000000000000") == "My credit card: [CARD]"


def test_long_secrets_are_masked_whole():
    # Made-up token.
    assert personal_data.masked("token=" + "aB3." * 400 + " end") == "token=[SECRET] end"


def test_personal_data_of_odd_documents(odd_documents, no_documents):
    clean = personal_data.without_personal_data(odd_documents)
    assert clean.columns == odd_documents.columns and clean.count() == odd_documents.count()
    assert personal_data.personal_data(odd_documents).where("size(spans) > 0").count() == 0
    assert personal_data.personal_data(no_documents).count() == 0


def test_any_turn_can_be_read_back():
    draw = random.Random(2)
    parts = [*chat.CONTROLS, "\\", "<", "|", "a", "/s>", "INST]", "[", "<\\/s>", "<\\\\/s>"]
    for _ in range(5000):
        turn = chat.Turn(draw.choice(["user", "", "a\n", chat.START]), "".join(draw.choices(parts, k=draw.randint(0, 8))))
        written = chat.write_turn(turn)
        assert chat.read_turn(written)[0] == turn
    assert chat.write_turn(chat.Turn("user", "a <b> [c]")) == "<|turn|>user<|text|>a <b> [c]<|end|>"


def test_odd_conversations(spark):
    # Made up for the test: NULLs everywhere, repeated turns and an empty table.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", None), (1, 1, "assistant", "</s>"), (2, None, None, None), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_turns(turns)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {1: (3, 4), 2: (1, 0), None: (1, 0)}
    assert chat.conversation_digests(chat.format_turns(turns.limit(0))).count() == 0


def test_language_of_held_out_documents(spark, sf01, odd_documents, no_documents):
    docs = read_documents(spark, sf01)
    model = language_id.train(docs.where(~language_id.held_out()))
    told = language_id.identify(docs.where(language_id.held_out()), model).join(docs.select("doc_id", "lang"), "doc_id")
    accuracy = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert accuracy > 0.97
    assert language_id.with_known_language(docs, model).count() >= 0.995 * docs.count()
    odd = {r.doc_id: r for r in language_id.identify(odd_documents, model).collect()}
    assert odd[3].lang_pred == odd[4].lang_pred == odd[9].lang_pred == "und" and odd[1].lang_pred == "en"
    kept = language_id.with_known_language(odd_documents, model)
    assert kept.columns == odd_documents.columns and {3, 4, 8, 9}.isdisjoint(r.doc_id for r in kept.collect())
    assert language_id.identify(no_documents, model).count() == 0
    assert language_id.train(no_documents).languages == []


def test_fingerprints_tell_edits():
    text = "".join(f"Sentence {i} says {i * i}. " + "\n" * (i % 7 == 0) for i in range(200))
    edited = text.replace("Sentence 120 says", "Sentence 120 said")
    assert "".join(merkle.paragraphs(text)) == text
    old, new = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert merkle.fingerprint(text) == old and merkle.likeness(old, old) == 1
    assert merkle.edited_paragraphs(old, new) == [i for i, p in enumerate(merkle.paragraphs(edited)) if "120 said" in p]
    assert 0.98 < merkle.likeness(old, new) < 1
    assert merkle.likeness(old, merkle.fingerprint("Quite another text.")) < 0.05


def test_fingerprints_of_odd_documents(odd_documents, no_documents):
    rows = merkle.with_fingerprints(odd_documents.withColumn("other", F.col("text")), ("other",)).collect()
    assert len(rows) == odd_documents.count() and all(r.other_likeness == 1 for r in rows)
    assert merkle.with_fingerprints(no_documents).count() == 0
