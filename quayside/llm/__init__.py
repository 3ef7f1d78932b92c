"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
``quayside.llm.queries`` applies them to the ``documents`` table of a folder.
"""
