"""feedpulse: Spark jobs for feeds of polled social-media posts.

The library turns raw poll responses (one HTTP body per message, landed in
files or read from a message bus) into clean first-copy posts, archive
documents and per-window metrics.  Every step is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so the same code serves batch
tables and Structured Streaming.

Sub-packages:

* ``functions`` - column expressions: JSON typing and coercion, tokenizing,
  time windows.
* ``operators`` - parse and classify messages, first-copy dedup, window
  metrics, documents, reports and archive maintenance.
* ``sources`` - readers and writers: landed responses, message-bus records,
  document folders.
* ``plans`` - batch jobs wired end to end from a folder of tables.
* ``streaming`` - the streaming jobs, with checkpoints and exactly-once sinks.
"""

__version__ = "0.1.0"
