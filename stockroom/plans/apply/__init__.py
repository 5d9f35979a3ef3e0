"""Batch jobs that apply a log of documents to the stored state.

The store applies one document at a time and rejects a document whole on its
first failing rule. Here a job takes all documents at once and produces the
same verdicts and the same new state with set-based DataFrame operations:

* ``ordered`` judges documents of any kinds in seq order, ``effects`` gives the
  state they leave, and ``log`` applies a whole log with them;
* ``alone`` applies one kind by itself in the same way, ``simple`` those kinds
  whose verdicts need at most one ordered pass per key.

Each job returns an ``ApplyResult``: the verdicts (seq, accepted, reason) and
the new ``State``; ``operators.publish`` writes that state as a new version.
"""
