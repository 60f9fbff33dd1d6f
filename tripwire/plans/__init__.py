"""Jobs built from the operators.  Each public job takes ``(spark, base_dir)``
(the folder holding the input tables) plus keyword parameters, and returns a
lazy DataFrame."""
