"""Join keys and other column names shared across tables."""

APPLICANT_ID = "sk_id_curr"
BUREAU_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
ID_COLUMNS = (APPLICANT_ID, BUREAU_ID, PREVIOUS_LOAN_ID)

# 1 if the applicant had payment difficulty, else 0.
TARGET = "target"

# Tags each row as 'train' or 'test' when a DataFrame contains both splits.
DATASET = "dataset"

NON_FEATURE_COLUMNS = (DATASET, APPLICANT_ID, TARGET)

# The model's input feature vector and its predicted probability of payment difficulty.
FEATURES = "features"
SCORE = "score"
