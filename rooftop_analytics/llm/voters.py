"""Lexicon and regex voters (labelling functions) that produce weak toxicity labels."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rooftop_analytics.llm.terms import STEM_LENGTHS, find_terms

MAX_VOTERS = 63


@dataclass(frozen=True)
class Voter:
    """A labelling function that votes ``toxic`` or non-toxic if any of its ``terms`` match, and abstains otherwise."""

    name: str
    terms: tuple[str, ...]
    toxic: bool = True

    def __post_init__(self):
        for term in self.terms:
            is_invalid_stem = (
                term.endswith("*") and len(term.rstrip("*")) not in STEM_LENGTHS
            )
            if is_invalid_stem or not (term.startswith("/") or term == term.lower()):
                raise ValueError(
                    f"{term!r} is not a lower-case word, a stem of 3 to 8 letters or a pattern"
                )


def _lexicon_voter(name: str, terms: str) -> Voter:
    return Voter(name, tuple(terms.split()))


def _regex_voter(name: str, pattern: str, toxic: bool = True) -> Voter:
    return Voter(name, (f"/{pattern}/",), toxic)


# Default voters for common abuse and signs of civility. Deployments should add their own, including for slurs.
VOTERS = (
    _lexicon_voter(
        "stupidity", "cretin* dimwit* dumb dumbass* idiot* imbecil* moron* stupid*"
    ),
    _lexicon_voter("contempt", "loser losers lowlife* pathetic useless worthless"),
    _lexicon_voter(
        "disgust", "disgusting filth garbage repulsive scum scumbag* trash vermin"
    ),
    _lexicon_voter(
        "ridicule", "buffoon* clown clowns fool fools freak freaks jerk jerks"
    ),
    _lexicon_voter(
        "profanity", "asshole* bastard* bitch* bullshit fuck* motherfucker shit shitty"
    ),
    _lexicon_voter("german", "abschaum arschloch dummkopf trottel* vollidiot"),
    _lexicon_voter("french", "abruti* connard* crétin* imbécile salaud*"),
    _lexicon_voter("spanish", "cabrón estúpid* gilipollas imbécil pendej*"),
    _regex_voter(
        "name_calling",
        r"\byou(?:'re| are)?(?: such| so)?(?: an?)? (?:idiot|moron|loser|stupid|pathetic)",
    ),
    _regex_voter("dismissal", r"\b(?:shut up|get lost|go to hell|nobody likes you)\b"),
    _regex_voter(
        "threat", r"\b(?:kill yourself|drop dead|i(?:'ll| will) (?:kill|hurt) you)\b"
    ),
    _regex_voter(
        "masked_abuse",
        r"\b(?:f[*#]+c?k|sh[*1!]t\b|b[*1!]tch|[1!]d[i1!][o0]t|id[1!][o0]t|idi0t|m0r[o0]n)",
    ),
    _regex_voter(
        "courtesy",
        r"\b(?:thank you|many thanks|kind regards|much appreciated)\b",
        toxic=False,
    ),
    _regex_voter(
        "legal_notice",
        r"\b(?:all rights reserved|licensed under|released under)\b",
        toxic=False,
    ),
)


def cast_votes(voters: Sequence[Voter], texts: pa.Array) -> np.ndarray:
    """Return one bitmask per text, where bit j is set if voter j votes on that text."""
    if len(voters) > MAX_VOTERS:
        raise ValueError(f"there is room for {MAX_VOTERS} voters, not {len(voters)}")
    term_to_bitmask: dict[str, int] = {}
    for voter_idx, voter in enumerate(voters):
        for term in voter.terms:
            term_to_bitmask[term] = term_to_bitmask.get(term, 0) | 1 << voter_idx
    text_idx, term = find_terms(texts, pa.array(term_to_bitmask, pa.string()))
    votes = np.zeros(len(texts), np.int64)
    np.bitwise_or.at(
        votes, text_idx, np.array(list(term_to_bitmask.values()), np.int64)[term]
    )
    return votes
