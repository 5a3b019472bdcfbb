-- The two meal plans.
SELECT * FROM (VALUES (1, 'DEMI-PENSIONNAIRE'), (2, 'EXTERNE')) t(meal_plan_id, meal_plan)
