"""Recovering the turns of chat transcripts.

A transcript is plain text in which speakers are marked in all kinds of ways, or not at
all.  Every line shows a feature: a marker of a role, a question, code or a list, plain text,
or nothing.  A hidden Markov model has a state for each role, once for the first line of a turn
and once for the lines that continue it.  Viterbi finds the likeliest states of all lines, and
the turns are rendered in one canonical form.

Where user and assistant go by names of their own, as in ``Anna: ...`` and ``Ben: ...``, each
name gets one role for the whole transcript: the first speaks as the user, every other takes
the role opposite to the names that it mostly speaks next to.  A transcript without any marker
is split by its questions, lists and plain lines alone, so plain talk without questions stays
one turn.

Transcripts may come in numbered parts; each part is parsed by itself, so no task holds
more than one part of a long conversation.  NULL and empty transcripts have no turns and an empty
rendering.  Repeated rows are parsed each; extra columns are kept out.  An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers of each role go by in markers.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "agent", "model", "answer", "a"),
}
_ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
# A name in brackets, behind # signs or before a colon, then the text of the line.
MARKER = re.compile(r"^\s*(?:#{1,4}\s*|\*\*|\[|<\|?)?\s*([^\W\d_]{1,12})\s*(?:\*\*|\]|\|?>)?\s*(?::\s*(?:\*\*)?|(?<=[\]>])\s*|$)(.*)$")

FEATURES = ("system", "user", "assistant", "question", "structured", "plain", "blank", "reply")
# Probability of each feature on the first line of a turn of each role, and on later lines.  A reply is a line behind a
# question; it is told apart only where nobody is marked.
OPENING = np.array([
    [0.93, 0.002, 0.002, 0.006, 0.02, 0.036, 0.002, 0.002],
    [0.002, 0.90, 0.002, 0.05, 0.004, 0.038, 0.002, 0.002],
    [0.002, 0.002, 0.90, 0.01, 0.03, 0.052, 0.002, 0.002]])
UNMARKED = np.array([
    [0.001, 0.001, 0.001, 0.10, 0.30, 0.577, 0.01, 0.01],
    [0.001, 0.001, 0.001, 0.50, 0.05, 0.427, 0.01, 0.01],
    [0.001, 0.001, 0.001, 0.08, 0.10, 0.307, 0.01, 0.50]])
LATER = np.array([
    [0.001, 0.001, 0.001, 0.05, 0.25, 0.497, 0.15, 0.05],
    [0.001, 0.001, 0.001, 0.15, 0.10, 0.547, 0.15, 0.05],
    [0.001, 0.001, 0.001, 0.05, 0.25, 0.497, 0.15, 0.05]])
# Who speaks first, and who speaks after whom.
FIRST = np.array([0.2, 0.7, 0.1])
NEXT = np.array([[0.02, 0.90, 0.08], [0.01, 0.09, 0.90], [0.01, 0.90, 0.09]])
TURN_ENDS = 0.4


def _feature(line: str) -> int:
    """Number of the feature of a line without a marker."""
    if not line.strip():
        return FEATURES.index("blank")
    if re.match(r"\s*(?:[-*•>]|\d+[.)]|```|\|)\s?", line):
        return FEATURES.index("structured")
    return FEATURES.index("question" if line.rstrip().endswith("?") else "plain")


def _marker(line: str) -> tuple[str, str] | None:
    """The name that a line is marked with, in lower case, and the text behind it."""
    found = MARKER.match(line)
    return (found[1].lower(), found[2]) if found and (found[2] or line.strip() != found[1]) else None


def _roles_of_names(names: list[str]) -> dict[str, str]:
    """A role for each of the ``names``, which stand in the order in which they speak."""
    beside: dict[str, Counter] = defaultdict(Counter)
    for a, b in zip(names, names[1:]):
        if a != b:
            beside[a][b] += 1
            beside[b][a] += 1
    roles: dict[str, str] = {}
    for name in dict.fromkeys(names):
        lean = sum(n if roles[other] == "user" else -n for other, n in beside[name].items() if other in roles)
        roles[name] = "assistant" if lean > 0 else "user"
    return roles


def _speakers(markers: list[tuple[str, str] | None]) -> dict[str, str]:
    """Roles by name.  Names of their own count only if neither user nor assistant is marked as such, and if two or more
    speakers are marked from the first line on; so a line like ``Note: ...`` opens no turn."""
    names = [m[0] for m in markers if m]
    if any(_ROLE_OF.get(name, "system") != "system" for name in names):
        return _ROLE_OF
    own = [name for name in names if name not in _ROLE_OF]
    return _ROLE_OF | _roles_of_names(own) if markers[0] and len(set(names)) > 1 else _ROLE_OF


def viterbi(features: list[int], opening: np.ndarray = OPENING) -> list[int]:
    """Likeliest state of every line: the role's number if it opens a turn, 3 more if it continues one."""
    emit = np.log(np.vstack([opening, LATER]))
    move = np.full((6, 6), -np.inf)
    for state in range(6):
        move[state, :3] = np.log(TURN_ENDS * NEXT[state % 3])
        move[state, 3 + state % 3] = np.log(1 - TURN_ENDS)
    best, back = np.append(np.log(FIRST), [-np.inf] * 3) + emit[:, features[0]], []
    for f in features[1:]:
        reach = best[:, None] + move
        back.append(reach.argmax(axis=0))
        best = reach.max(axis=0) + emit[:, f]
    path = [int(best.argmax())]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def parse(transcript: str | None) -> list[tuple[str, str]]:
    """(role, text) of every turn."""
    lines = (transcript or "").strip("\n").split("\n")
    if not any(line.strip() for line in lines):
        return []
    markers = [_marker(line) for line in lines]
    speakers = _speakers(markers)
    seen = [(FEATURES.index(speakers[m[0]]), m[1]) if m and m[0] in speakers else (_feature(line), line) for m, line in zip(markers, lines)]
    features, opening = [f for f, _ in seen], OPENING
    if min(features) >= len(ROLES):
        question, opening = FEATURES.index("question"), UNMARKED
        features = [FEATURES.index("reply") if before == question != f and lines[i].strip() else f for i, (before, f) in enumerate(zip([-1, *features], features))]
    turns: list[tuple[str, list[str]]] = []
    for state, (_, text) in zip(viterbi(features, opening), seen):
        if state < 3 or not turns:
            turns.append((ROLES[state % 3], []))
        turns[-1][1].append(text)
    return [(role, "\n".join(text).strip()) for role, text in turns]


def render(turns: list[tuple[str, str]]) -> str:
    """Canonical form: every turn between a role tag and an end tag."""
    return "".join(f"<|{role}|>\n{text}\n<|end|>\n" for role, text in turns)


def format_chats(transcripts: DataFrame, keys: list[str], text: str = "transcript") -> DataFrame:
    """Per row: ``keys``, the roles of its turns, the texts of its turns, and the canonical rendering."""

    @F.pandas_udf("roles array<string>, turns array<string>, rendered string")
    def chats(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in batches:
            parsed = [parse(t) for t in series]
            yield pd.DataFrame({
                "roles": [[r for r, _ in turns] for turns in parsed], "turns": [[t for _, t in turns] for turns in parsed],
                "rendered": [render(turns) for turns in parsed]}, index=series.index)

    return transcripts.select(*keys, chats(F.col(text)).alias("chat")).select(*keys, "chat.*")
