"""Analyses implemented as DataFrame transformations that compose with ``DataFrame.transform``.

Most are lazy. Those that reuse an intermediate table or need its size evaluate it eagerly.

Terminology:

response
    One typed answer; see :func:`learngain.operators.responses.normalise_responses`.
knowledge answer
    A response marked correct or incorrect (``is_correct`` is not null).
rating
    A response on the Likert scale (``likert_score`` is not null).
attempt
    A named player's responses in one session at one timepoint, across any number of files.
enrolment
    A named player in one session, covering both the pre- and post-training attempts.
"""
