import hashlib
import random

from carelake.llm.chat import conversation_digests, format_turns


def test_digests_match_the_source(spark):
    """Made-up turns with control strings, line breaks and NULLs, read back from the training text."""
    draw, rows = random.Random(9), []
    parts = ["<s>", "</s>", "[INST]", "<\\s>", "<|end|>", "<\\|end|>", "\n", "é", "yes", " ", "\\"]
    for conv in range(60):
        for turn in range(draw.randint(1, 5)):
            text = draw.choice([None, "".join(draw.choices(parts, k=draw.randint(0, 8)))])
            rows.append((conv, turn, draw.choice(["user", "assistant", "system", None]), text))
    want = set()
    for conv in range(60):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        turns = "".join(f"{role}\n{text}\n" for role, text in own)
        want.add((conv, len(own), hashlib.sha256(turns.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest()))
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    assert {tuple(r)[:5] for r in conversation_digests(format_turns(docs)).collect()} == want
