"""Licence notices in texts, found with a generalised suffix automaton of licence words.

The automaton holds every run of words of every template. Texts stream through it and
yield matching statistics: at each word, the longest run ending there that some template
has. Runs that can't be extended are chained, template by template, into spans, and a
span counts when it covers enough of its template.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves, and the label of each.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Paragraphs of common licence notices, with the label of each. A file may hold any of them alone.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    (
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License.",
    ),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    (
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ),
    (
        "bsd",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
        "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
        "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    (
        "gpl",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    ),
    ("gpl", "You should have received a copy of the GNU General Public License along with this program."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    (
        "isc",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
        "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE.",
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    (
        "mit",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("reserved", "All rights reserved"),
]
#: Shortest run of words that is chained, widest gap between chained runs, in words, and
#: the share of a template that a span must cover.
LEAST_RUN = 3
WIDEST_GAP = 6
LEAST_COVERED = 0.7

#: Letters, digits and bytes over 0x7F stay, A-Z in lower case; all else parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if re.match(rb"[0-9a-z\x80-\xff]", bytes([b])) else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class SuffixAutomaton:
    """All runs of words of several texts; each state knows where its runs end."""

    def __init__(self, texts: Iterable[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, words in enumerate(texts):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].add((number, place + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        state = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[state] = known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        return state

    def _clone(self, last: int, word: bytes, known: int) -> int:
        copy = self._new(self.length[last] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def longest_runs(self, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
        """Runs of ``least`` words or more that can't be extended: end in ``words``, length, state."""
        found, state, length, start = [], 0, 0, self.next[0]
        for place, word in enumerate(words):
            if length == 0 and word not in start:
                continue
            if word not in self.next[state]:
                if length >= least:
                    found.append((place, length, state))
                while state >= 0 and word not in self.next[state]:
                    state = self.link[state]
                if state < 0:
                    state = length = 0
                    continue
                length = self.length[state]
            state = self.next[state][word]
            length += 1
        if length >= least:
            found.append((len(words), length, state))
        return found


def _spans(automaton: SuffixAutomaton, sizes: list[int], words: list[bytes]) -> list[tuple[int, int, int, float]]:
    """Chains of runs in template order: template, first word, words and share covered."""
    open_, done = {}, []
    for end, length, state in automaton.longest_runs(words, LEAST_RUN):
        for number, template_end in sorted(automaton.ends[state]):
            begin, template_begin = end - length, template_end - length
            chain = open_.get(number)
            if chain and 0 <= begin - chain[1] <= WIDEST_GAP and 0 <= template_begin - chain[2] <= WIDEST_GAP:
                open_[number] = (chain[0], end, template_end, chain[3] + length)
            elif not chain or chain[1] <= begin or chain[3] < length:
                if chain:
                    done.append((number, chain))
                open_[number] = (begin, end, template_end, length)
    done += open_.items()
    return sorted((n, c[0], c[1] - c[0], c[3] / sizes[n]) for n, c in done if c[3] >= LEAST_COVERED * sizes[n])


def _phrase_starts(joined: bytes, phrase: bytes) -> list[int]:
    starts, words, counted, at = [], 0, 0, joined.find(phrase)
    while at >= 0:
        words += joined.count(b" ", counted, at)
        starts.append(words)
        counted, at = at, joined.find(phrase, at + 1)
    return starts


def scan(text: Column, templates=TEMPLATES, phrases=PHRASES) -> Column:
    """What each text says of its licence: a struct of ``n_words``, ``phrases`` and ``spans``.

    ``phrases`` has ``label`` and ``first_word`` of each place where a phrase's words stand
    consecutively; ``spans`` has ``label``, ``first_word``, ``n_words`` and ``covered`` (0 to
    1) of each chained span. Words are counted from 0. Null and empty texts have none.
    """
    templates, phrases = list(templates), dict(phrases)
    shape = "n_words long, phrases array<struct<label string, first_word long>>, spans array<struct<label string, first_word long, n_words long, covered double>>"

    @F.pandas_udf(shape)
    def of(texts: pd.Series) -> pd.DataFrame:
        notices = [words_of(t.encode()) for _, t in templates]
        automaton, sizes = SuffixAutomaton(notices), [len(n) for n in notices]
        wanted = {b" " + b" ".join(words_of(p.encode())) + b" ": label for p, label in phrases.items()}
        rows = []
        for text in texts:
            words = words_of(text)
            joined = b" " + b" ".join(words) + b" "
            named = [{"label": label, "first_word": at} for phrase, label in wanted.items() for at in _phrase_starts(joined, phrase)]
            spans = [{"label": templates[n][0], "first_word": at, "n_words": size, "covered": share} for n, at, size, share in _spans(automaton, sizes, words)]
            rows.append((len(words), named, spans))
        return pd.DataFrame(rows, columns=["n_words", "phrases", "spans"])

    return of(text.cast("binary"))
