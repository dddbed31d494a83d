"""Machine learning jobs trained on the play log.

Prediction jobs take a ``cutoff`` and train only on plays before it. They report actual outcomes since the
cutoff alongside their predictions, so every run also serves as an evaluation on held-out data.
"""
