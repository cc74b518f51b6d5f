"""Models trained on previously loaded data and used to validate incoming data.

Each model is a few tables of counts and moments. Training is an aggregation and scoring is a join,
so neither the data nor the model has to fit on one machine.
"""
