"""Text operators for preparing large training corpora.

Each module holds one operator with a general DataFrame interface; :mod:`tarmac.llm.jobs`
applies them to the corpus tables of a folder.  Nothing outside this package imports it.
"""
