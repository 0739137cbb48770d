"""Exact SentencePiece token counts at every prefix of a text.

Byte-pair encoding has one useful property: a sequence of pieces is the
encoding of their text exactly when every two neighbours stay apart if encoded
on their own.  So the last piece of a prefix follows from the last pieces of
shorter prefixes, and one pass over a word gives the token count of each of its
prefixes.  Pieces never reach over the start of a word, so counts of words add
up.  With the counts stored, "how many tokens has this part" and "how much text
fits a budget" are look-ups; nothing is encoded again.

A NULL text counts as empty: 0 bytes, 0 tokens.  Repeated rows give repeated
results, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dtslens.llm.arrow import map_texts, tokenizer_file

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Entries that a task remembers of words, and of neighbours; beyond that it starts anew.
REMEMBERED = 500_000
#: Characters whose words a task holds at a time.
PORTION = 4_000_000


class PrefixCounter:
    """Counts tokens of word prefixes; a word starts with its space marks."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces):
            raise ValueError("pieces must not hold a line end, nor a space after another character")
        #: Lengths of the pieces with these last two characters, longest first.
        self.lengths: dict[str, list[int]] = {}
        for n in sorted({len(p) for p in self.pieces if len(p) > 1}, reverse=True):
            for end in {p[-2:] for p in self.pieces if len(p) == n}:
                self.lengths.setdefault(end, []).append(n)
        self.split = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self.apart: dict[tuple[str, str], bool] = {}
        self.tokens: dict[str, int] = {}

    def stay_apart(self, left: str, right: str) -> bool:
        """True if the encoding of two pieces in a row is just these two; a line end before them keeps off others.

        A character that the vocabulary lacks is written as its bytes and never merges with anything.
        """
        if left and left not in self.pieces:
            return True
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        self.apart[left, right] = out = self.model.encode("\n" + left + right, out_type=str)[2:] == [left, right][not left:]
        return out

    def prefixes(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with the token counts of its prefixes, from length 0 on.

        Counts of the part that a word shares with the word before it are kept,
        so sorted words need little work.  A list is good until the next step.
        """
        counts, last, before, apart = [0], [""], "", self.apart
        for word in words:
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del counts[same + 1:], last[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for length in self.lengths.get(word[max(0, end - 2):end], ()):
                    if length <= end and (piece := word[end - length:end]) in self.pieces:
                        left = last[-length]
                        fits = apart.get((left, piece))
                        if self.stay_apart(left, piece) if fits is None else fits:
                            counts.append(counts[-length] + 1)
                            break
                else:
                    piece = word[end - 1]  # a character by itself, written as its bytes if it has no piece
                    counts.append(counts[-1] + (1 if piece in self.pieces else len(piece.encode())))
                last.append(piece)
            yield word, counts
            before = word

    def words(self, text: str | None) -> list[str]:
        return self.split(self.model.normalize(text)) if text else []

    def learn(self, texts: list[list[str]]) -> None:
        """Remember the counts of all words of some texts."""
        if len(self.tokens) >= REMEMBERED:
            self.tokens.clear()
        self.tokens.update((w, c[-1]) for w, c in self.prefixes(sorted(set().union(*texts) - self.tokens.keys())))

    def all_counts(self, text: str | None) -> list[int]:
        """Token counts of every prefix of the normalised text."""
        out, total = [0], 0
        for _, counts in self.prefixes(self.words(text)):
            out += [total + c for c in counts[1:]]
            total += counts[-1]
        return out

    def fitting(self, words: list[str], budget: int) -> int:
        """Length of the longest prefix that has at most ``budget`` tokens."""
        length = total = fits = 0
        for word in words:
            if total > budget:
                break
            now = total + self.tokens[word]
            if now <= budget:
                fits = length + len(word)
            else:
                (_, counts), = self.prefixes([word])
                fits = length + max(k for k, c in enumerate(counts) if total + c <= budget)
            length, total = length + len(word), now
        return fits


def portions(texts: list[str | None], characters: int) -> Iterator[list[str | None]]:
    """The texts in order, in lists that end once they hold so many characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "")
        if size >= characters:
            yield portion
            portion, size = [], 0
    yield portion


def prefix_token_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        model: str = MODEL, folder: str | None = None) -> DataFrame:
    """Per document, ``prefix_tokens``: entry k is the token count of the first k characters.

    Characters are those of the normalised text, which starts with one space mark.
    """
    def rows(texts):
        counter = PrefixCounter(tokenizer_file(model, folder))
        return [(counter.all_counts(t),) for t in texts]

    return map_texts(docs, id_column, text_column, [T.StructField("prefix_tokens", T.ArrayType(T.IntegerType()))], rows)


def token_counts(docs: DataFrame, budget: int, id_column: str = "doc_id", text_column: str = "text",
                 model: str = MODEL, folder: str | None = None) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and how many characters of the normalised text fit ``budget`` tokens."""
    columns = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_tokens", "n_fitting_chars")]
    counters: list[PrefixCounter] = []  # one per task, made at its first batch

    def rows(texts):
        if not counters:
            counters.append(PrefixCounter(tokenizer_file(model, folder)))
        counter = counters[0]
        for portion in portions(texts, PORTION):
            counter.learn(split := [counter.words(t) for t in portion])
            for text, words in zip(portion, split):
                tokens = sum(map(counter.tokens.__getitem__, words))
                yield (len((text or "").encode()), tokens,
                       sum(map(len, words)) if tokens <= budget else counter.fitting(words, budget))

    return map_texts(docs, id_column, text_column, columns, rows)
