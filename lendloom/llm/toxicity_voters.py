"""Rule-based labeling functions ("voters") and term extraction for the toxicity model.

A voter either labels a text as toxic or abstains. Individual voters may be noisy: the label model
estimates the accuracy of each on the given corpus.
"""

import re

# English keywords for each category of abuse.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin fool loser losers clown jerk dimwit",
    "belittling": "stupid dumb idiotic brainless pathetic worthless useless incompetent",
    "contempt": "scum trash garbage filth vermin parasite disgusting repulsive vile subhuman",
    "profanity": "fuck fucking shit bullshit asshole bastard bitch crap",
}

# RE2 patterns for abusive phrases and writing styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid)",
    "threats": r"(?i)\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissals": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|kill yourself|i hate you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole|[i1]d[i1]0t)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!{2,}",
}

STEM_LENGTHS = (4, 5, 7)

_WORD_PATTERN = re.compile(r"\w+")


def terms(text: str) -> set[str]:
    """Return a text's lowercase words, plus prefixes marked with ``*`` to match inflections."""
    words = set(_WORD_PATTERN.findall(text.lower()))
    stems = (
        [word[:size] + "*" for word in words if len(word) >= size]
        for size in STEM_LENGTHS
    )
    return words.union(*stems)
