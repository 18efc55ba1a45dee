"""Site-configurable settings for reading and scoring exports."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from learngain.schemas import CELL_COLUMNS


class Header(NamedTuple):
    """A mapping from a workbook header to its target column."""

    text: str
    column: str


class TopicRule(NamedTuple):
    """A rule that assigns ``topic`` to questions containing ``keyword``."""

    keyword: str
    topic: str


class ScalePoint(NamedTuple):
    """A lower-case poll answer, its rating and whether it counts as agreement."""

    answer: str
    score: int
    agrees: bool


class KeywordGroup(NamedTuple):
    """Poll statements that are reported together because they contain one of ``keywords``.

    A group without keywords matches every statement. Groups marked ``confidence`` are used in the confidence
    benchmark. Groups marked ``closing`` rate the training as a whole and appear at the end of the metric table.
    """

    group_id: str
    label: str
    keywords: tuple[str, ...]
    confidence: bool = False
    closing: bool = False

    @property
    def search_terms(self) -> tuple[str, ...]:
        """The keywords, falling back to the empty string, which matches every statement."""
        return self.keywords or ("",)


class Construct(NamedTuple):
    """A participant summary column: the mean rating of statements containing any of ``keywords``."""

    name: str
    keywords: tuple[str, ...]


# Column headers of a quiz export.
HEADERS = (
    Header("Player", "player"),
    Header("Role", "role"),
    Header("Team", "team"),
    Header("RMF Experience", "experience"),
    Header("Question Number", "question_label"),
    Header("Question", "question"),
    Header("Answer", "answer"),
    Header("Correct / Incorrect", "outcome"),
    Header("Score (points)", "score_points"),
    Header("Current Total Score (points)", "total_score"),
    Header("Answer Time (seconds)", "answer_time_sec"),
    Header("Intended Application", "intended_application"),
    Header("Open Text Feedback", "open_text"),
    Header("Planned Change", "planned_change"),
)

# Knowledge topics of the default course, in priority order. U+2011 is a non-breaking hyphen.
TOPIC_RULES = (
    TopicRule("security categorization", "Security Categorization"),
    TopicRule("rmf roles", "RMF Roles"),
    TopicRule("fips 199", "FIPS\u2011199"),
    TopicRule("system description", "System Description"),
)

# The four-point Likert agreement scale.
RATING_SCALE = (
    ScalePoint("strongly disagree", 1, False),
    ScalePoint("disagree", 2, False),
    ScalePoint("agree", 3, True),
    ScalePoint("strongly agree", 4, True),
)

# Poll statements of the default course, in the order of the metric table.
KEYWORD_GROUPS = (
    KeywordGroup("role_clarity", "role clarity", ("role", "responsibilities")),
    KeywordGroup(
        "confidence_1",
        "confidence",
        ("map security", "privacy requirements", "NIST 800\u201153"),
        confidence=True,
    ),
    KeywordGroup(
        "confidence_2",
        "confidence",
        ("detail/describe the key RMF roles", "Authorizing Official"),
        confidence=True,
    ),
    KeywordGroup(
        "confidence_3",
        "confidence",
        ("compose each section", "system description"),
        confidence=True,
    ),
    KeywordGroup("practical", "practical application", ("improve",)),
    KeywordGroup("usefulness", "training usefulness", ("useful",)),
    KeywordGroup(
        "new_learning",
        "new learning",
        ("learned something new", "new information"),
        closing=True,
    ),
    KeywordGroup(
        "recommendation", "training recommendation", ("recommend",), closing=True
    ),
)

# Rating columns of the participant summary.
CONSTRUCTS = (
    Construct("role_clarity", ("role",)),
    Construct(
        "confidence", ("confidence", "map security", "rmf roles", "system description")
    ),
    Construct("practical", ("improve",)),
    Construct("usefulness", ("useful",)),
    Construct("new_learning", ("learned something new",)),
    Construct("recommendation", ("recommend",)),
)

# English stop words excluded from feedback word counts.
STOP_WORDS = tuple(
    "the and a an of to in is was were be been for on with at by from "
    "will would could should it its that this these those as per".split()
)


@dataclass(frozen=True)
class Settings:
    """Immutable job configuration; use :func:`dataclasses.replace` to create a modified copy.

    Keywords match as case-insensitive literal substrings. ``session_pattern`` is a regular expression applied to
    the lower-cased file name; its first group captures the session. ``hide_players`` pseudonymises player names
    as responses are built, so no response table or report contains them. ``sort_across_files`` sorts player
    reports globally across part files, at the cost of one extra shuffle.
    """

    file_token: str = "kahoot"
    session_pattern: str = "rmf([0-9]{2})"
    session_label: str = "Training "
    headers: tuple[Header, ...] = HEADERS
    hide_players: bool = False
    pseudonym_digits: int = 10

    topic_rules: tuple[TopicRule, ...] = TOPIC_RULES
    default_topic: str = "Other"
    rating_scale: tuple[ScalePoint, ...] = RATING_SCALE
    keyword_groups: tuple[KeywordGroup, ...] = KEYWORD_GROUPS
    constructs: tuple[Construct, ...] = CONSTRUCTS
    role_keywords: tuple[str, ...] = ("role",)
    planned_change_keywords: tuple[str, ...] = ("improve",)
    stop_words: tuple[str, ...] = STOP_WORDS

    target_score: float = 6000
    proficiency_pct: float = 80
    confidence_step: float = 0.5

    n_lowest_questions: int = 5
    n_extreme_domains: int = 3
    n_top_words: int = 20
    report_prefix: str = "RMF_"
    sort_across_files: bool = False

    def __post_init__(self) -> None:
        identifiers = {
            "header columns": [header.column for header in self.headers],
            "rating scale answers": [point.answer for point in self.rating_scale],
            "keyword group ids": [group.group_id for group in self.keyword_groups],
            "construct names": [construct.name for construct in self.constructs],
        }
        for description, values in identifiers.items():
            if len(set(values)) < len(values):
                raise ValueError(f"The {description} must all differ.")
        if unknown_columns := set(identifiers["header columns"]) - set(CELL_COLUMNS):
            raise ValueError(
                f"Headers name unknown columns: {', '.join(sorted(unknown_columns))}."
            )
        if not all(name.isidentifier() for name in identifiers["construct names"]):
            raise ValueError(
                "Construct names become column names, so they must be plain identifiers."
            )
        if self.confidence_step <= 0 or self.pseudonym_digits <= 0:
            raise ValueError("confidence_step and pseudonym_digits must be positive.")

    @property
    def confidence_groups(self) -> tuple[KeywordGroup, ...]:
        """The keyword groups used in the confidence benchmark."""
        return tuple(group for group in self.keyword_groups if group.confidence)


DEFAULTS = Settings()
