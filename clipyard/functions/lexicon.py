"""Sentiment lexicon mapping common English words and emoji to a valence from -3 to 3."""

from __future__ import annotations

import re
from types import MappingProxyType

# Base forms only; regular inflections are generated by _inflect.
_WORDS_BY_VALENCE = {
    3: "adore amaze awesome best brilliant excellent fantastic incredible love masterpiece"
    " outstanding perfect stunning superb triumph wonderful",
    2: "admire appreciate beautiful charming clever delight delightful enjoy enjoyable entertain"
    " fascinate favorite favourite fun gem good gorgeous great happy helpful hilarious impress"
    " impressive informative insightful inspire nice recommend thank underrated useful",
    1: "agree better clear cool decent funny glad interesting lol solid tidy worth wow",
    -1: "confuse disagree meh mistake outdated overrated problem repetitive sad slow unclear weak"
    " weird wrong",
    -2: "annoy bad bore broken chore clickbait cringe disappoint disappointment dislike dull fail"
    " fake frustrate lazy mess messy mislead nonsense pointless poor regret resent ruin sloppy"
    " stupid suck tedious ugly useless waste worse",
    -3: "awful despise disaster disgust dreadful garbage hate horrible pathetic rubbish scam"
    " terrible trash unwatchable worst",
}
# Emoji are language-independent.
_EMOJI_BY_VALENCE = {
    3: "❤😍🥰💖💯",
    2: "👍🔥😀😁😊👏🎉🙌",
    1: "😂🤣🙂🙏",
    -1: "😕😢🙄😴",
    -2: "👎😞💔",
    -3: "😡🤬🤮",
}

# (pattern, replacement) pairs for phrases whose sentiment differs from that of their words.
IDIOMS = (
    (r"(?:can'?t|cannot|couldn'?t) \w+ (?:\w+ ){0,2}enough", "great"),
    (
        r"(?:can'?t|cannot) (?:wait|stop \w+ing)|couldn'?t (?:agree more|be better)",
        "great",
    ),
    (r"never (?:\w+ ){1,2}(?:so|such|this|more|a (?=better|worse))", ""),
    (
        r"not (?:only|just)|no (?:doubt|wonder)|without (?:a )?doubt|nothing (?:but|short of)",
        "",
    ),
    (r"well done|keep it up|made my day|top notch|spot on", "great"),
    (
        r"fell asleep|thanks for nothing|oh great|gave up|(?:too|way too) (?:long|loud)",
        "bad",
    ),
    # Treat "like" as a verb only after its subject or a negation.
    (r"(?<=\b(?:i|we|really|do|did|(?:do|did|does)(?:n'?t| not)) )like", "enjoy"),
    (r"liked|liking", "enjoy"),
)


def _inflect(word: str) -> list[str]:
    stem = re.sub(r"(?<![aeiou])y$", "i", word)
    short_stem = stem.removesuffix("e")
    plural = f"{stem}es" if stem[-1] in "is" else f"{word}s"
    gerund = f"{word.removesuffix('e')}ing"
    return [
        word,
        plural,
        f"{short_stem}ed",
        f"{short_stem}est",
        gerund,
        f"{gerund}ly",
        f"{stem}ly",
    ]


DEFAULT_LEXICON = MappingProxyType(
    {
        form: valence
        for valence, words in _WORDS_BY_VALENCE.items()
        for word in words.split()
        for form in _inflect(word)
    }
    | {
        emoji: valence
        for valence, all_emoji in _EMOJI_BY_VALENCE.items()
        for emoji in all_emoji
    }
)
