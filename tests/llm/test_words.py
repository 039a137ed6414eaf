import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillscope.llm.words import TokenizedTexts


@given(st.lists(st.text("aAé1 ,\n世😀", max_size=12), max_size=5))
@settings(deadline=None, database=None)
def test_batch_tokenization_matches_per_text_tokenization(texts):
    tokenized = TokenizedTexts(texts)
    text_offsets = tokenized.origins[tokenized.text]
    spans = zip(
        tokenized.text, tokenized.starts - text_offsets, tokenized.stops - text_offsets
    )
    words = [texts[text_index][start:stop] for text_index, start, stop in spans]
    assert words == [word for text in texts for word in re.findall("[aAé1]+|世", text)]
    assert tokenized.hashes.tolist() == [
        TokenizedTexts([word.lower()]).hashes[0] for word in words
    ]
    assert len(set(tokenized.hashes)) == len({word.lower() for word in words})
    assert tokenized.gaps().tolist() == [
        gap for text in texts for gap in TokenizedTexts([text]).gaps()
    ]
