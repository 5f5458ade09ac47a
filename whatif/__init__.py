"""What-if scoring of interventions on Apache Spark.

For each person in a register and each intervention they could be offered, the library estimates
the probability of relapse with a random forest trained without that person's own outcomes.

The scores are associations in historical data, conditional on the intervention reaching its goal.
They are not causal effects, and the features include gender, age and place of residence.
"""

__version__ = "0.1.0"
