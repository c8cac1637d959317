"""Plain versions of the operators, which compare everything with everything."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def runs(items, width):
    return [tuple(items[k : k + width]) for k in range(len(items) - width + 1)]


def kept_words(docs, width):
    """Per doc_id, the words outside runs that also start in a document with a smaller doc_id."""
    found = {}
    for doc, text in docs:
        own = words(text)
        earlier = {run for other, t in docs if other < doc for run in runs(words(t), width)}
        gone = {k + i for k, run in enumerate(runs(own, width)) if run in earlier for i in range(width)}
        found[doc] = [w for k, w in enumerate(own) if k not in gone]
    return found


def shingles(text, width):
    own = words(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return set(runs(own, width)) or ({tuple(own)} if own else set())


def components(docs, width, percent):
    """Per doc_id, the smallest doc_id that links of similar shingle sets lead to."""
    sets = {doc: shingles(text, width) for doc, text in docs}
    found = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and found[a] < found[b]:
                    found[b], changed = found[a], True
    return found


def segmentations(pieces, text):
    """All ways to cut a text into pieces, with the chance of each. Characters that are no piece are spelt in bytes."""
    content = {}
    for i, (a, b) in enumerate(zip(pieces.bounds[:-1], pieces.bounds[1:])):
        if b > a and i not in pieces.byte_piece:
            content[pieces.data[a:b].tobytes()] = i

    def cut(rest):
        if not rest:
            yield (), 1.0
        size = next((n for n in range(1, len(rest)) if rest[n] & 0xC0 != 0x80), len(rest))
        heads = [(n, (content[rest[:n]],)) for n in range(1, len(rest) + 1) if rest[:n] in content]
        if rest and rest[:size] not in content:
            heads.append((size, tuple(int(pieces.byte_piece[b]) for b in rest[:size])))
        for n, ids in heads:
            weight = 1.0
            for i in ids:
                weight *= pieces.weight[i]
            for others, chance in cut(rest[n:]):
                yield ids + others, weight * chance

    found = dict(cut(text))
    total = sum(found.values())
    return {ids: weight / total for ids, weight in found.items()}


def phrases(text, known):
    """How many phrases a text has if each is the longest that occurs in the known bytes. A symbol that never occurs ends a phrase."""
    count, phrase = min(len(text), 1), b""
    for symbol in text:
        phrase += bytes([symbol])
        if phrase not in known:
            count, phrase = count + 1, bytes([symbol])
            phrase = phrase if phrase in known else b""
    return count
