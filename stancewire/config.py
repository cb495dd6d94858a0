"""Fixed vocabulary of the stance service: labels, topic keywords, lexicon, patterns."""

from __future__ import annotations

# Stance labels in model output order: index 0, 1, 2 of the classifier's logits.
LABELS = ("neutral", "with palestine", "with israel")

# Default topic keywords; a post is on the topic when one of them matches a word of its
# title or text after stemming.
DEFAULT_KEYWORDS = (
    "israel", "palestine", "hamas", "ghaza", "jerusalem",
    "zionist", "zionism", "palestinian", "israeli", "al-aqsa",
)


# Word lists of the built-in lexicon scorer, one per label in LABELS order.
LEXICON = (
    ("report", "update", "says", "according", "statement"),
    ("ceasefire", "occupation", "siege", "refugees", "blockade"),
    ("hostages", "security", "defense", "rockets", "terror"),
)

# A word token: letters and digits, with inner hyphens or slashes keeping compounds whole.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:[-/][\p{L}\p{N}]+)*"

# Prompt layout read by the stance classifier.
PROMPT_TITLE = "title of the post: "
PROMPT_POST = "\npost: "
PROMPT_COMMENT = "\ncomment: "
POST_PARENT_SEPARATOR = ". "

# Live job settings: hourly windows, 15 minutes of allowed lateness, 5 second trigger.
WINDOW_DURATION = "1 hour"
WATERMARK_DELAY = "15 minutes"
TRIGGER_INTERVAL = "5 seconds"

# Model input window of the transformer classifier, in word pieces.
MAX_PROMPT_TOKENS = 512
