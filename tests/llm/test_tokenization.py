"""Piecewise encoding against the tokenizer applied to whole texts."""

import random

import pytest

from cartcast.llm.tokenization import END_OF_TEXT_ID, Encoder, default_tokenizer

# Made-up texts with marks, digits, several scripts and unusual white space.
ODD = ["", "a", " ", "\n", "x ", "\t", "a\tb c\t", "it's don't, I'll. 'S", "a,b ,c ,. d.,' e!?'", "12,5 ³²½, Ⅷ. é, ñandú",
       "漢字, ไทย, हिन्दी. ß", "<|endoftext|>, a<|endoftext|>b", " x  y", "x\r\ny\rz q", "😀, 😀a. a😀,", "a\0b", "\nThe. \nfoo"]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(default_tokenizer())


def test_pieces_give_the_ids_of_the_whole_text(encoder):
    draw = random.Random(3)
    parts = [*" \n,.;:!?'aébZ9½\t-漢", "́", " ", " the", " of", "'s"]
    texts = ODD + ["".join(draw.choices(parts, k=draw.randrange(1, 25))) for _ in range(5000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        whole = encoder.known.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == [*whole, END_OF_TEXT_ID], text


def test_a_null_text_is_its_end_alone(encoder):
    assert [ids.tolist() for ids in encoder.encode([None])] == [[END_OF_TEXT_ID]]
