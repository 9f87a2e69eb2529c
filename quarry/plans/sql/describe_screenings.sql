SELECT 'age' AS column_name, count(age)::BIGINT AS count, avg(age::DOUBLE)::DOUBLE AS mean, stddev_samp(age::DOUBLE)::DOUBLE AS std, min(age)::DOUBLE AS min, quantile_cont(age::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(age::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(age::DOUBLE, 0.75)::DOUBLE AS q3, max(age)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'height_cm' AS column_name, count(height_cm)::BIGINT AS count, avg(height_cm::DOUBLE)::DOUBLE AS mean, stddev_samp(height_cm::DOUBLE)::DOUBLE AS std, min(height_cm)::DOUBLE AS min, quantile_cont(height_cm::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(height_cm::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(height_cm::DOUBLE, 0.75)::DOUBLE AS q3, max(height_cm)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'weight_kg' AS column_name, count(weight_kg)::BIGINT AS count, avg(weight_kg::DOUBLE)::DOUBLE AS mean, stddev_samp(weight_kg::DOUBLE)::DOUBLE AS std, min(weight_kg)::DOUBLE AS min, quantile_cont(weight_kg::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(weight_kg::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(weight_kg::DOUBLE, 0.75)::DOUBLE AS q3, max(weight_kg)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'waist_cm' AS column_name, count(waist_cm)::BIGINT AS count, avg(waist_cm::DOUBLE)::DOUBLE AS mean, stddev_samp(waist_cm::DOUBLE)::DOUBLE AS std, min(waist_cm)::DOUBLE AS min, quantile_cont(waist_cm::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(waist_cm::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(waist_cm::DOUBLE, 0.75)::DOUBLE AS q3, max(waist_cm)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'eyesight_left' AS column_name, count(eyesight_left)::BIGINT AS count, avg(eyesight_left::DOUBLE)::DOUBLE AS mean, stddev_samp(eyesight_left::DOUBLE)::DOUBLE AS std, min(eyesight_left)::DOUBLE AS min, quantile_cont(eyesight_left::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(eyesight_left::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(eyesight_left::DOUBLE, 0.75)::DOUBLE AS q3, max(eyesight_left)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'eyesight_right' AS column_name, count(eyesight_right)::BIGINT AS count, avg(eyesight_right::DOUBLE)::DOUBLE AS mean, stddev_samp(eyesight_right::DOUBLE)::DOUBLE AS std, min(eyesight_right)::DOUBLE AS min, quantile_cont(eyesight_right::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(eyesight_right::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(eyesight_right::DOUBLE, 0.75)::DOUBLE AS q3, max(eyesight_right)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'hearing_left' AS column_name, count(hearing_left)::BIGINT AS count, avg(hearing_left::DOUBLE)::DOUBLE AS mean, stddev_samp(hearing_left::DOUBLE)::DOUBLE AS std, min(hearing_left)::DOUBLE AS min, quantile_cont(hearing_left::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(hearing_left::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(hearing_left::DOUBLE, 0.75)::DOUBLE AS q3, max(hearing_left)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'hearing_right' AS column_name, count(hearing_right)::BIGINT AS count, avg(hearing_right::DOUBLE)::DOUBLE AS mean, stddev_samp(hearing_right::DOUBLE)::DOUBLE AS std, min(hearing_right)::DOUBLE AS min, quantile_cont(hearing_right::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(hearing_right::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(hearing_right::DOUBLE, 0.75)::DOUBLE AS q3, max(hearing_right)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'systolic' AS column_name, count(systolic)::BIGINT AS count, avg(systolic::DOUBLE)::DOUBLE AS mean, stddev_samp(systolic::DOUBLE)::DOUBLE AS std, min(systolic)::DOUBLE AS min, quantile_cont(systolic::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(systolic::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(systolic::DOUBLE, 0.75)::DOUBLE AS q3, max(systolic)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'relaxation' AS column_name, count(relaxation)::BIGINT AS count, avg(relaxation::DOUBLE)::DOUBLE AS mean, stddev_samp(relaxation::DOUBLE)::DOUBLE AS std, min(relaxation)::DOUBLE AS min, quantile_cont(relaxation::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(relaxation::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(relaxation::DOUBLE, 0.75)::DOUBLE AS q3, max(relaxation)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'fasting_blood_sugar' AS column_name, count(fasting_blood_sugar)::BIGINT AS count, avg(fasting_blood_sugar::DOUBLE)::DOUBLE AS mean, stddev_samp(fasting_blood_sugar::DOUBLE)::DOUBLE AS std, min(fasting_blood_sugar)::DOUBLE AS min, quantile_cont(fasting_blood_sugar::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(fasting_blood_sugar::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(fasting_blood_sugar::DOUBLE, 0.75)::DOUBLE AS q3, max(fasting_blood_sugar)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'cholesterol' AS column_name, count(cholesterol)::BIGINT AS count, avg(cholesterol::DOUBLE)::DOUBLE AS mean, stddev_samp(cholesterol::DOUBLE)::DOUBLE AS std, min(cholesterol)::DOUBLE AS min, quantile_cont(cholesterol::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(cholesterol::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(cholesterol::DOUBLE, 0.75)::DOUBLE AS q3, max(cholesterol)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'triglyceride' AS column_name, count(triglyceride)::BIGINT AS count, avg(triglyceride::DOUBLE)::DOUBLE AS mean, stddev_samp(triglyceride::DOUBLE)::DOUBLE AS std, min(triglyceride)::DOUBLE AS min, quantile_cont(triglyceride::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(triglyceride::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(triglyceride::DOUBLE, 0.75)::DOUBLE AS q3, max(triglyceride)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'hdl' AS column_name, count(hdl)::BIGINT AS count, avg(hdl::DOUBLE)::DOUBLE AS mean, stddev_samp(hdl::DOUBLE)::DOUBLE AS std, min(hdl)::DOUBLE AS min, quantile_cont(hdl::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(hdl::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(hdl::DOUBLE, 0.75)::DOUBLE AS q3, max(hdl)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'ldl' AS column_name, count(ldl)::BIGINT AS count, avg(ldl::DOUBLE)::DOUBLE AS mean, stddev_samp(ldl::DOUBLE)::DOUBLE AS std, min(ldl)::DOUBLE AS min, quantile_cont(ldl::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(ldl::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(ldl::DOUBLE, 0.75)::DOUBLE AS q3, max(ldl)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'hemoglobin' AS column_name, count(hemoglobin)::BIGINT AS count, avg(hemoglobin::DOUBLE)::DOUBLE AS mean, stddev_samp(hemoglobin::DOUBLE)::DOUBLE AS std, min(hemoglobin)::DOUBLE AS min, quantile_cont(hemoglobin::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(hemoglobin::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(hemoglobin::DOUBLE, 0.75)::DOUBLE AS q3, max(hemoglobin)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'urine_protein' AS column_name, count(urine_protein)::BIGINT AS count, avg(urine_protein::DOUBLE)::DOUBLE AS mean, stddev_samp(urine_protein::DOUBLE)::DOUBLE AS std, min(urine_protein)::DOUBLE AS min, quantile_cont(urine_protein::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(urine_protein::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(urine_protein::DOUBLE, 0.75)::DOUBLE AS q3, max(urine_protein)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'serum_creatinine' AS column_name, count(serum_creatinine)::BIGINT AS count, avg(serum_creatinine::DOUBLE)::DOUBLE AS mean, stddev_samp(serum_creatinine::DOUBLE)::DOUBLE AS std, min(serum_creatinine)::DOUBLE AS min, quantile_cont(serum_creatinine::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(serum_creatinine::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(serum_creatinine::DOUBLE, 0.75)::DOUBLE AS q3, max(serum_creatinine)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'ast' AS column_name, count(ast)::BIGINT AS count, avg(ast::DOUBLE)::DOUBLE AS mean, stddev_samp(ast::DOUBLE)::DOUBLE AS std, min(ast)::DOUBLE AS min, quantile_cont(ast::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(ast::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(ast::DOUBLE, 0.75)::DOUBLE AS q3, max(ast)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'alt' AS column_name, count(alt)::BIGINT AS count, avg(alt::DOUBLE)::DOUBLE AS mean, stddev_samp(alt::DOUBLE)::DOUBLE AS std, min(alt)::DOUBLE AS min, quantile_cont(alt::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(alt::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(alt::DOUBLE, 0.75)::DOUBLE AS q3, max(alt)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'gtp' AS column_name, count(gtp)::BIGINT AS count, avg(gtp::DOUBLE)::DOUBLE AS mean, stddev_samp(gtp::DOUBLE)::DOUBLE AS std, min(gtp)::DOUBLE AS min, quantile_cont(gtp::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(gtp::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(gtp::DOUBLE, 0.75)::DOUBLE AS q3, max(gtp)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'dental_caries' AS column_name, count(dental_caries)::BIGINT AS count, avg(dental_caries::DOUBLE)::DOUBLE AS mean, stddev_samp(dental_caries::DOUBLE)::DOUBLE AS std, min(dental_caries)::DOUBLE AS min, quantile_cont(dental_caries::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(dental_caries::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(dental_caries::DOUBLE, 0.75)::DOUBLE AS q3, max(dental_caries)::DOUBLE AS max FROM health_screenings
UNION ALL
SELECT 'smoking' AS column_name, count(smoking)::BIGINT AS count, avg(smoking::DOUBLE)::DOUBLE AS mean, stddev_samp(smoking::DOUBLE)::DOUBLE AS std, min(smoking)::DOUBLE AS min, quantile_cont(smoking::DOUBLE, 0.25)::DOUBLE AS q1, quantile_cont(smoking::DOUBLE, 0.5)::DOUBLE AS median, quantile_cont(smoking::DOUBLE, 0.75)::DOUBLE AS q3, max(smoking)::DOUBLE AS max FROM health_screenings
