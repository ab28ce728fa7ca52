"""Brute-force reference implementations of the corpus operators. Input rows start with an ID and a text."""

import collections
import itertools
import math
import re
from fractions import Fraction

from tokenizers import Tokenizer

from tests.llm.corpus import ascii_lower, split_words
from tests.support.brute_force import components


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def label_components(ids, edges):
    """Return ``(minimum ID in the connected component, degree)`` for each row, given edges between row indices."""
    neighbors = {row: set() for row in range(len(ids))}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for component in components(neighbors):
        component_ids |= dict.fromkeys(
            component, min({ids[row] for row in component} - {None}, default=None)
        )
    return [(component_ids[row], len(neighbors[row])) for row in neighbors]


def jaccard_groups(rows, width, threshold):
    """Group rows by Jaccard similarity and return ``(doc_id, n_shingles, component_id, n_links)`` for each."""
    doc_words = [split_words(ascii_lower(row[1])) for row in rows]
    shingle_sets = [
        set(sliding_windows(words, min(width, len(words)))) if words else set()
        for words in doc_words
    ]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and overlap * denominator >= numerator * (
            len(a) + len(b) - overlap
        )

    edges = [
        (i, j)
        for i, j in itertools.combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    return [
        (row[0], len(shingles), *group)
        for row, shingles, group in zip(
            rows, shingle_sets, label_components([row[0] for row in rows], edges)
        )
    ]


def deduplicate_passages(rows, width):
    """Map each distinct ``(doc_id, text)`` to the words that remain after removing duplicate passages."""
    seen, remaining_words = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        remaining_words[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def pieces(rows, tokenizer_file, capacity):
    """Split tokenized documents into pieces of at most ``capacity`` tokens, as ``(doc_id, piece, start, ids)``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoded = [
        (row[0], [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0])
        for row in rows
    ]
    return [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def unigram_scores(training_rows, rows):
    """Score rows with a smoothed unigram model and return ``(doc_id, n_tokens, n_known, base_score)`` for each."""
    counts = collections.Counter(
        token for row in training_rows for token in tokenize(row[1])
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    token_freqs_per_doc = [
        (row[0], [counts[token] for token in tokenize(row[1])]) for row in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(n > 0 for n in freqs),
            math.fsum(math.log10((n + 0.1) / total) for n in freqs),
        )
        for doc_id, freqs in token_freqs_per_doc
    ]


def quality_counts(text):
    """Return the quality metrics ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = collections.Counter(sliding_windows(words, 8))
    repeated_positions = {
        start + i
        for start, window in enumerate(sliding_windows(words, 8))
        if ngram_counts[window] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def url_verdict(url, rules, default="allow"):
    """Apply the longest matching rule to a URL and return ``(host, path, rule, verdict)``."""
    host_and_path = (url or "").partition("://")[2].split("#")[0].split("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def bm25_top_documents(docs, queries, top_k=10, k1=8, b=90):
    """Return the ``top_k`` documents per query by BM25 score, as ``(item_id, rank, doc_id, score)``."""

    def extract_terms(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text)
        )

    doc_stats = [
        (row[0], tfs, tfs.total())
        for row in docs
        if (tfs := collections.Counter(extract_terms(row[1])))
    ]
    n_docs = len(doc_stats)
    n_terms = sum(n for *_, n in doc_stats)
    doc_freqs = collections.Counter(term for _, tfs, _ in doc_stats for term in tfs)
    query_terms = collections.defaultdict(set)
    for item_id, text in queries:
        query_terms[item_id].update(extract_terms(text))

    def score_term(term, tf, doc_length):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        return idf * (
            10**9
            * tf
            // (1000 * tf + k1 * (100 - b + b * doc_length * n_docs // n_terms))
        )

    results = []
    for item_id, terms in query_terms.items():
        scores = [
            (doc_id, sum(score_term(term, tfs[term], n) for term in terms & tfs.keys()))
            for doc_id, tfs, n in doc_stats
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:top_k], 1)
            if hit[1] > 0
        ]
    return results


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def spelling_variants(occurrences, min_length=7, min_count=2, min_ratio=10):
    """Match words to more frequent spellings one edit away, returning ``(word, form, root, n, n_near, form_n)``."""
    counts = collections.Counter(
        word for word in occurrences if word is not None and len(word) >= min_length
    )
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbors = {word: [] for word in counts}
    for a, b in itertools.combinations(counts, 2):
        if (a[:1] == b[:1] or a[-1:] == b[-1:] or len(a) == 1) and is_one_edit_apart(
            a, b
        ):
            neighbors[a].append(b)
            neighbors[b].append(a)
    top_neighbors = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]
