"""A plain-Python reading of the arrival CSV rules, used to check the Spark parser."""

HEADER = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
TYPES = [int, int, int, str, str, float, int, int, str, float, str, str]
NULLS = ("", "NA", "nan", "N/A")


def tokenize(s):
    fields, quoted, i = [], [], 0
    while True:
        if i < len(s) and s[i] == '"':
            j, buf = i + 1, ""
            while True:
                k = s.find('"', j)
                if k < 0:
                    return None
                if k + 1 < len(s) and s[k + 1] == '"':
                    buf += s[j:k] + '"'
                    j = k + 2
                    continue
                buf += s[j:k]
                i = k + 1
                break
            fields.append(buf)
            quoted.append(True)
            if i == len(s):
                return fields, quoted
            if s[i] != ",":
                return None
            i += 1
        else:
            k = s.find(",", i)
            tok = s[i:] if k < 0 else s[i:k]
            if '"' in tok:
                return None
            fields.append(tok)
            quoted.append(False)
            if k < 0:
                return fields, quoted
            i = k + 1


def classify(line):
    """('header' | 'blank' | 'bad', None) or ('good', typed values)."""
    s = line[1:] if line.startswith("﻿") else line
    s = s[:-1] if s.endswith("\r") else s
    if s == HEADER:
        return "header", None
    if s == "":
        return "blank", None
    tok = tokenize(s)
    if tok is None or len(tok[0]) != len(TYPES):
        return "bad", None
    vals = []
    for v, q, t in zip(*tok, TYPES):
        if not q and v in NULLS:
            vals.append(None)
        elif t is str:
            vals.append(v)
        else:
            try:
                vals.append(t(v))
            except ValueError:
                return "bad", None
    return "good", vals
