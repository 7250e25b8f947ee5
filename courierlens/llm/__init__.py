"""Jobs that prepare text for language-model training: detection, de-duplication, scoring and packing of documents.

Every operator takes and returns DataFrames.  ``corpus_pipeline.py`` at the top
of the repository chains five of them into one run.
"""
