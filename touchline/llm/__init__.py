"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- each input row produces one result, so duplicate rows get identical results and empty input gives empty output;
- null text is treated as an empty string, and a null `doc_id` is passed through;
- texts are processed unsplit, in blocks of about one megabyte; a longer text gets its own block;
- an output column overwrites any input column of the same name, and no other column names are reserved.
"""
