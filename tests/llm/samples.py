"""Rows made up for the tests, with odd ones among them."""

import random

SCHEMA = "doc_id long, text string, lang string"


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(seed=1):
    """Texts that share passages, copies and near copies, and null, empty, repeated and very long ones."""
    rng = random.Random(seed)
    shared = [sentence(rng, n) for n in (12, 13, 14, 60)]
    texts = []
    for k in range(60):
        text = sentence(rng, rng.randrange(0, 90))
        if k % 3 == 0:
            text = f"{text}\n{rng.choice(shared)}  {sentence(rng, rng.randrange(5))}"
        texts.append(text)
    near = sentence(rng, 200).split()
    for k in range(12):
        copy = list(near)
        copy[k * 3] = f"changed{k}"
        texts.append(" ".join(copy))
    texts += [texts[4], texts[4].upper(), None, "", " \t\n", "one", "One", "żółć 😀 東京 \x0b x", "same " * 300, sentence(rng, 20_000)]
    return [(1000 - 7 * k, text, None if k % 5 else "xx") for k, text in enumerate(texts)]
