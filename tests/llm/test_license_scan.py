import re
import time

from salesmart.llm.license_scan import NOTICES, PHRASES, compiled, fuzzy_spans, scan_licenses, scan_text

# Made-up notices for these tests.
TEXTS = [
    "Code under the MIT License, under the mit-license!",
    "cc BY nc BY nc cc by NC.\nCC by nc",
    "Licensed under the Apche Licence, Version 2.0 and more",
    "nothing at all", "", None, "under the mit licenses", "é" * 3000 + " all rights reserved",
    "Under THE mit license under\tthe\nmit license",
]


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({p[1] for p in places}))


def test_exact_phrases_match_brute_force(documents):
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0])]
    got = scan_licenses(documents(rows)).collect()
    assert len(got) == len(rows)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=str) \
        == sorted(((i, *brute(t)) for i, t in rows), key=str)


def test_notices_with_errors(documents):
    rows = {r.doc_id: r for r in scan_licenses(documents(list(enumerate(TEXTS)))).collect()}
    assert rows[2].labels == "apache-2" and rows[2].n_base == 0 and 0.9 < rows[2].score < 1
    assert [(n.first_word, n.last_word, n.edits) for n in rows[2].notices] == [(0, 6, 2)]
    assert rows[3].labels == "" and rows[3].score == 0
    assert rows[7].labels == "all-rights-reserved"


def test_every_edit_within_the_bound_is_found():
    phrase = "mozilla public license"
    notice, = compiled([(phrase, "mpl", 2)])
    for i in range(len(phrase)):
        for j in range(i + 1, len(phrase)):
            text = " x " + phrase[:i] + "q" + phrase[i + 1:j] + phrase[j + 1:] + " y "
            assert fuzzy_spans(text.encode(), notice), text
    assert not fuzzy_spans(b" mo illa pub ic lice se ", notice)


def test_relatives_of_a_licence_keep_their_own_label(documents):
    """Made-up notices, some misspelt, each with the labels that it must get."""
    cases = {
        "Licensed under the Apache License, Version 1": "apache-1", "Licensed under the Apache Licence, Version 2": "apache-2",
        "Licensed under the Apache License, Version 3": "", "Licensed under CC BY-ND": "cc-by-nd", "Licenced under CC BY": "cc-by",
        "small rights reserved": "", "all right reserved": "all-rights-reserved", "released under the MPL license": "",
        "relased under the MIT licence": "mit", "GNU Leser General Public License": "", "GNU Lesser Genral Public License": "lgpl",
    }
    got = {r.doc_id: r.labels for r in scan_licenses(documents(list(enumerate(cases)))).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_long_text_full_of_notices_takes_time_in_proportion():
    notices = compiled(NOTICES)

    def seconds(n):
        start = time.process_time()
        row = scan_text(b"All rights reserved. Mozila public license, and more. " * n, [], notices)
        assert len(row[-1]) == 2 * n and row[-1][-1]["last_word"] == 8 * n - 3
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 3.5 * seconds(8_000)


def test_empty_table(documents):
    assert scan_licenses(documents([])).count() == 0
