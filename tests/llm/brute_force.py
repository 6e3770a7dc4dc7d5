"""Brute-force Python reference implementations used to validate the distributed operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def word_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def encode_texts(tokenizer_path, texts, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [eos_id] for encoding in encodings]


def find_contamination(texts, benchmark_items, window=13):
    """Yield the word count, matched word positions and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := plain_words_of(text):
            for ngram in word_ngrams(words, min(window, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    sizes = set(map(len, item_ids_by_ngram))
    for words in map(plain_words_of, texts):
        matched_positions, item_ids = set(), set()
        for size in sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        yield len(words), matched_positions, sorted(item_ids - {None})


def remove_duplicate_spans(documents, window=50):
    """Yield each document's words, excluding any window that also occurs in a document with a lower ID."""
    min_id_by_hash = {}
    for doc_id, text in documents:
        for ngram in (
            word_ngrams(split_words(text), window) if doc_id is not None else ()
        ):
            min_id_by_hash[hash(ngram)] = min(
                doc_id, min_id_by_hash.get(hash(ngram), doc_id)
            )
    for doc_id, text in documents:
        words, duplicate_positions = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, window)):
            if doc_id is not None and min_id_by_hash[hash(ngram)] < doc_id:
                duplicate_positions.update(range(start, start + window))
        yield [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]


def cluster_by_similarity(documents, ngram_size=5, threshold=0.8):
    """Map each document ID to its cluster ID and degree in the Jaccard similarity graph. IDs must be unique."""
    ngram_sets, inverted_index = {}, defaultdict(list)
    for doc_id, text in documents:
        words = split_words(text)
        ngram_sets[doc_id] = (
            set(word_ngrams(words, min(ngram_size, len(words)))) if words else set()
        )
        for ngram in ngram_sets[doc_id]:
            inverted_index[ngram].append(doc_id)
    intersection_sizes = Counter()
    for ids, count in Counter(map(tuple, inverted_index.values())).items():
        intersection_sizes.update(dict.fromkeys(combinations(ids, 2), count))
    adjacency = defaultdict(list)
    for (left_id, right_id), count in intersection_sizes.items():
        if (
            count / (len(ngram_sets[left_id]) + len(ngram_sets[right_id]) - count)
            >= threshold
        ):
            adjacency[left_id].append(right_id)
            adjacency[right_id].append(left_id)
    cluster_ids = {}
    for root_id in sorted(ngram_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += adjacency[doc_id]
    return {
        doc_id: (cluster_ids[doc_id], len(adjacency[doc_id])) for doc_id in ngram_sets
    }


def evaluate_url(url, rules):
    """Return the URL's host, path, longest matching rule and verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def find_nearest_neighbours(ids, vectors, query_ids, k):
    """Return each query's top ``k`` (ID, cosine similarity) pairs, excluding the query itself."""
    ids, vectors = np.array(ids), np.array(vectors, np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    neighbours = {}
    for row in np.flatnonzero(np.isin(ids, query_ids)):
        similarities = (vectors * vectors[row]).sum(axis=1) / (norms * norms[row])
        order = np.lexsort((ids, -similarities))
        neighbours[ids[row]] = [
            (ids[i], similarities[i]) for i in order[order != row][:k]
        ]
    return neighbours
