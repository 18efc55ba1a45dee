"""Sample dataset of 19 answers from four players, small enough to verify every metric by hand."""

import csv

from tests.support import POST_FILE, PRE_FILE

FILES = {"pre": PRE_FILE, "post": POST_FILE}
QUESTIONS = {
    "roles": "Which RMF roles accept risk?",
    "fips": "What does FIPS 199 define?",
    "my role": "I understand my role.",
    "can map": "I can map security controls to a system description.",
    "can detail": "I can detail/describe the key RMF roles.",
}

# Player names and comments are synthetic.
ANSWERS_CSV = """\
timepoint,player,question,answer,outcome,total_score,answer_time_sec,open_text
pre,ann,roles,A,Correct,1000,4,
pre,ann,fips,B,Incorrect,1000,6,
pre,ann,my role,Disagree,Incorrect,1000,2,
pre,ann,can map,Disagree,Incorrect,1000,4,
pre,bob,roles,A,Correct,3000,5,
pre,bob,fips,A,CORRECT,6000,slow,
pre,bob,my role,Agree,Incorrect,6000,3,
pre,cy,roles,,,1000,20,
post,ann,roles,A,Correct,4000,3,
post,ann,fips,A,Correct,7000,3,
post,ann,my role,Agree,Incorrect,7000,2,
post,ann,can map,Strongly Agree,Incorrect,7000,1,
post,ann,can detail,Disagree,Incorrect,7000,1,"The labs were great, très great!"
post,bob,roles,A,Correct,5000,4,
post,bob,fips,B,Incorrect,5000,8,
post,bob,my role,Agree,Incorrect,5000,3,
post,bob,can detail,Disagree,Incorrect,5000,1,More hands-on labs.
post,dee,roles,B,Incorrect,0,9,
post,dee,can detail,Strongly Agree,Incorrect,0,2,
"""


def example_records():
    return [
        {column: value or None for column, value in row.items()}
        | {
            "question": QUESTIONS[row["question"]],
            "source_file": FILES[row["timepoint"]],
        }
        for row in csv.DictReader(ANSWERS_CSV.splitlines())
    ]
